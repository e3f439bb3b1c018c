"""Test analytics jobs against hand-computed results on small datasets, with values on both sides of each threshold."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskpulse.catalog import get_all_jobs
from tests.checks import assert_rows_equal
from tests.desks import Desk, at, make_party_json, rated, make_tags_json

JOBS = get_all_jobs()
DAY_SECONDS = 86_400
WEEK, NEXT_WEEK, THIRD_WEEK = (at(days=days).date() for days in (0, 7, 14))
TWO_THIRDS_PCT = 200 / 3


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that saves a test dataset and runs the named job on it."""
    return lambda name, desk: JOBS[name](spark, desk.save(tmp_path))


def make_response_time_desk():
    """Build a dataset with first responses at 120, 300, 301 and 0 s, a bot-only reply and two non-roster assignees."""
    desk = Desk()
    priority_fields = {
        "priority": "priority",
        "tags": make_tags_json("Billing", "Login"),
    }
    desk.conversation("1", conversation_rating=rated(5, "Très bien"), **priority_fields)
    desk.conversation(
        "2",
        conversation_rating=rated(4),
        **priority_fields | {"tags": make_tags_json("Billing", "Login", "Login", " ")},
    )
    desk.conversation(
        "3",
        conversation_rating=rated(2, "très lent, si lent"),
        tags=make_tags_json("Billing"),
    )
    desk.conversation("4", assignee=make_party_json(102))
    desk.conversation(
        "5", assignee=make_party_json(102), conversation_rating=rated(3.5)
    )
    desk.conversation("6", assignee=make_party_json(900, "team"))
    desk.conversation("7", assignee=make_party_json(901))
    for key in "123457":
        desk.message(key, "user", at())
    for key, sender, offset_seconds in (
        ("1", "admin", 120),
        ("2", "admin", 300),
        ("3", "bot", 1),
        ("4", "bot", 5),
    ):
        desk.message(key, sender, at(offset_seconds))
    desk.message(
        "3",
        "admin",
        at(301),
        author=make_party_json("102"),
        attachments='[{"name": "a.png"}]',
    )
    desk.message("5", "admin", at())
    desk.event("3", "Assignment", at(400), assigned_to="101")
    desk.opening(at(100), at(200))
    return desk


CUBE_CELLS = [
    (101, True, 2, 2, 2, 2, 2, 4.5, 210.0),
    (101, False, 1, 1, 0, 1, 0, 2.0, 301.0),
    (101, None, 3, 3, 2, 3, 2, 11 / 3, 300.0),
    (102, False, 2, 1, 1, 1, 0, 4.0, None),
    (102, None, 2, 1, 1, 1, 0, 4.0, None),
    (None, True, 2, 2, 2, 2, 2, 4.5, 210.0),
    (None, False, 3, 2, 1, 2, 0, 3.0, 301.0),
    (None, None, 5, 4, 3, 4, 2, 3.75, 300.0),
]
RESPONSES_WITHIN_THRESHOLD = {60: 0, 120: 1, 300: 2} | dict.fromkeys(
    [600, 900, 1800, 3600, 14400, DAY_SECONDS], 3
)
STAR_COUNTS = {"1": 0, "2": 1, "3": 0, "4": 2, "5": 1, "other": 0}

EXPECTED_RESPONSE_RESULTS = {
    "business_hours_response": [
        ("1", 120, 20, False, True, True),
        ("2", 300, 100, False, True, True),
        ("3", 301, 100, False, False, True),
    ],
    "business_hours_weekly_sla": [
        (WEEK, 101, 3, 3, 3, 2, 3, TWO_THIRDS_PCT, 100, 100),
        (WEEK, 102, 2, 1, 0, 0, 0, 0, 0, None),
        (WEEK, None, 5, 4, 3, 2, 3, 50, 75, 100),
    ],
    "sla_by_priority": [
        (WEEK, "priority", 120, 2, 2, 1, 50, 210),
        (WEEK, "standard", 300, 3, 2, 0, 0, 301),
    ],
    "sla_threshold_sweep": [
        (WEEK, threshold, 4, count, 25 * count, count >= 2)
        for threshold, count in RESPONSES_WITHIN_THRESHOLD.items()
    ],
    "sla_by_asking_hour": [(1, 10, 5, 4, 2, 1, 1, 50, 300, 100)],
    "year_to_date_goals": [(2025, WEEK, 5, 4, 3, 4, 2, 75, 50, True, True)],
    "bot_inclusive_sla": [(WEEK, 5, 3, 4, 2, 4, TWO_THIRDS_PCT, 100)],
    "first_responder_kpis": [
        (WEEK, 101, 3, 1, 2, TWO_THIRDS_PCT, 210),
        (WEEK, 102, 1, 1, 0, 0, 301),
    ],
    "conversation_outcomes": [
        (WEEK, True, "answered", 3, 60),
        (WEEK, True, "bot_only", 1, 20),
        (WEEK, True, "agent_first", 1, 20),
        (WEEK, False, "abandoned", 1, 50),
        (WEEK, False, "unanswered", 1, 50),
    ],
    "low_rating_review_list": [
        ("3", WEEK, 101, "Agent A", 2, "très lent, si lent", ["Billing"], 1, 1, 1)
    ],
    "csat_by_response_band": [
        ("within_5m", 2, 2, 100, 100, 4.5),
        ("within_15m", 1, 1, 100, 0, 2),
        ("no_reply", 1, 0, 0, None, None),
        ("no_valid_time", 1, 1, 100, 100, 4),
    ],
    "remark_terms": [
        ("très", 2, 1, 50, 3.5),
        ("bien", 1, 0, 0, 5),
        ("lent", 1, 1, 100, 2),
    ],
    "tag_service_quality": [
        ("Billing", 3, 3, 3, TWO_THIRDS_PCT, TWO_THIRDS_PCT, 300),
        ("Login", 2, 2, 2, 100, 100, 210),
    ],
    "tag_cooccurrence": [("Billing", "Login", 2, 3, 2, 1)],
    "kpi_cube": [(week, *cell) for week in (WEEK, None) for cell in CUBE_CELLS],
    "weekly_message_volume": [
        (WEEK, "user", 5, 5, 1, 0, 1),
        (WEEK, "admin", 4, 4, 2, 1, 1),
    ],
    "roster_reconciliation": [
        ("101", "Agent A", 3, 3, at(300), "active_member"),
        ("102", "Agent B", 2, 1, at(301), "active_member"),
        ("103", "Agent C", 0, 0, None, "silent_member"),
        ("104", "Agent D", 0, 0, None, "silent_member"),
        ("900", None, 1, 0, None, "inbox_or_bot"),
        ("901", None, 1, 0, None, "unlisted_agent"),
    ],
    "definition_reconciliation": [
        (WEEK, "conversations", 5, 5, 5, 0),
        (WEEK, "rated", 4, 4, 4, 0),
        (WEEK, "replied", 4, 4, 4, 0),
        (WEEK, "within_sla", 2, 3, 2, 1),
    ],
    "overall_summary": [(7, 5, 1, 4, 4, 80, 80, 50, 75, 5, 4, 3.75)],
    "agent_weekly_kpis": [
        (WEEK, "Agent A", 3, 2, 3, 3.67, 66.7, 5, 66.7, 1),
        (WEEK, "Agent B", 2, 0, 1, 4, 100, None, 0, 2),
    ],
    "layered_agent_weekly": [
        (WEEK, 101, "Agent A", 3, 3, 3, 3.67, 100, 2, 66.7, 5, 4, 1),
        (WEEK, 102, "Agent B", 2, 2, 1, 4, 50, 1, 100, 0, 0, 2),
    ],
    "layered_weekly_heatmap": [(WEEK, 1, "Lundi", 9, 5)],
    "conversation_tags": [
        (key, WEEK, tag)
        for tag, keys in (("Billing", "123"), ("Login", "122"))
        for key in keys
    ],
    "tag_weekly_counts": [
        (WEEK, "Billing", 3, 50, 1, True),
        (WEEK, "Login", 3, 50, 2, True),
    ],
    "top_tag_trends": [
        ("Billing", WEEK, 1, 3, 3, None, 1, True),
        ("Login", WEEK, 2, 3, 3, None, 1, True),
    ],
    "topic_rating_marts_build": [
        ("tags", WEEK, "Billing", 3, 5, 60),
        ("tags", WEEK, "Login", 2, 5, 40),
        *(
            ("ratings", WEEK, stars, count, 4, 25 * count)
            for stars, count in STAR_COUNTS.items()
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESPONSE_RESULTS)
def test_response_time_and_rating_metrics(run, name):
    assert_rows_equal(
        run(name, make_response_time_desk()), EXPECTED_RESPONSE_RESULTS[name]
    )


def make_lifecycle_desk():
    """Build a dataset covering immediate reassignment, handback, closure, reopening after a week and snoozing."""
    desk = Desk()
    desk.conversation("1")
    desk.conversation("2", created_at=at(days=9), assignee=make_party_json(102))
    for event_id, offset_seconds, assignee_id in (
        ("a", 0, "101"),
        ("b", 0, "102"),
        ("f", 3600, "101"),
        ("j", 7 * DAY_SECONDS, "101"),
    ):
        desk.event(
            "1", "Assignment", at(offset_seconds), id=event_id, assigned_to=assignee_id
        )
    for event_id, offset_seconds in (("c", 10), ("d", 20), ("i", 7 * DAY_SECONDS)):
        desk.message("1", "user", at(offset_seconds), id=event_id)
    desk.message("1", "admin", at(70.5))
    desk.event("1", "Close", at(7200))
    desk.message("1", "admin", at(7300))
    desk.event("1", "Snooze", at(60, days=7))
    desk.event("unknown", "Quick Reply", at(days=10))
    return desk


BACKLOG = [(1, 0, 0), *[(0, 0, 0)] * 6, (0, 1, 0), (0, 1, 1), (1, 2, 1)]

EXPECTED_LIFECYCLE_RESULTS = {
    "assignment_spells": [
        ("a", "1", 101, at(), at(), "reassigned", 0),
        ("b", "1", 102, at(), at(3600), "reassigned", 3600),
        ("f", "1", 101, at(3600), at(7200), "closed", 3600),
        ("j", "1", 101, at(days=7), None, "open", None),
    ],
    "agent_assignment_workload": [
        (WEEK, 101, 2, 1, 1),
        (WEEK, 102, 1, 1, 1),
        (NEXT_WEEK, 101, 1, 1, 72),
    ],
    "agent_peak_concurrency": [
        (101, WEEK, 1, at(3600)),
        (102, WEEK, 1, at()),
        (101, NEXT_WEEK, 1, at(days=7)),
        *((101, at(days=day).date(), 1, at(-9 * 3600, days=day)) for day in (8, 9, 10)),
    ],
    "handoff_matrix": [
        (101, 102, 1, 1, 1, 0, True, True),
        (102, 101, 1, 1, 0, 3600, True, True),
    ],
    "reply_wait_times": [
        ("c", "1", 1, at(10), 2, at(70.5), "101", 60.5),
        ("i", "1", 2, at(days=7), 1, None, None, None),
    ],
    "reopened_weekly_volume": [(WEEK, 1, 0, 0, 0, 1), (NEXT_WEEK, 1, 1, 1, 1, 2)],
    "resolution_times": [
        (WEEK, 101, 1, 1, 0, 120, 120),
        (NEXT_WEEK, 102, 1, 0, 0, None, None),
    ],
    "daily_open_backlog": [
        (at(days=day).date(), *counts) for day, counts in enumerate(BACKLOG)
    ],
    "conversation_status_times": [
        (
            "1",
            101,
            "snoozed",
            10,
            120.5,
            7129.5,
            3 * DAY_SECONDS - 60,
            7 * DAY_SECONDS - 7200,
            5,
        ),
        ("2", 102, "new", DAY_SECONDS, 0, 0, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_LIFECYCLE_RESULTS)
def test_conversation_lifecycle_metrics(run, name):
    assert_rows_equal(
        run(name, make_lifecycle_desk()), EXPECTED_LIFECYCLE_RESULTS[name]
    )


def test_resolution_times_handle_ties_duplicates_and_nulls(run):
    desk = Desk()
    for key, close_offsets, message_offsets in (
        ("closed at once", [0, 0], [0, -5]),
        ("closed early and twice more", [-60, 600, 1200], [10, 700]),
        ("closed only before creation", [-60], [10]),
        ("asked while closing", [None, 1200], [None, 5, 1200]),
        ("no events", [], []),
        (None, [60], [120]),
    ):
        desk.conversation(key)
        for event_type, offsets in (
            ("Close", close_offsets),
            ("Message", message_offsets),
        ):
            for offset_seconds in offsets:
                desk.event(
                    key,
                    event_type,
                    None if offset_seconds is None else at(offset_seconds),
                    author=make_party_json("c0ffee", "user"),
                )
    desk.conversation("undated", created_at=None)
    desk.event("no events", "Close", at(60), id=None)
    desk.event("asked while closing", "Message", at(1300), author=None)
    for event_type, sender in (("Close", "user"), ("Snooze", "bot")):
        desk.event(
            "closed only before creation", event_type, at(60), id="no closure after all"
        )
        desk.message(
            "asked while closing", sender, at(1300), id="no customer after all"
        )
    for table in ("raw_conversations", "raw_parts"):
        desk.tables[table] *= 2
    assert_rows_equal(run("resolution_times", desk), [(WEEK, 101, 5, 3, 2, 10, 18)])


def test_repeat_contact_window_includes_exactly_168_hours(run):
    desk = Desk()
    for key, offset_seconds, tags in (
        ("1", 0, "A"),
        ("2", 7 * DAY_SECONDS, "AB"),
        ("3", 14 * DAY_SECONDS + 1, "B"),
        ("4", 14 * DAY_SECONDS + 2, "C"),
    ):
        desk.conversation(
            key, created_at=at(offset_seconds), tags=make_tags_json(*tags)
        )
        desk.message(key, "user", at(offset_seconds))
    expected_weeks = [
        (WEEK, 1, 1, 1, 1, 100),
        (NEXT_WEEK, 1, 1, 0, 0, 0),
        (THIRD_WEEK, 2, 1, 1, 0, 50),
    ]
    expected_issues = [
        ("1", "1", 2, at()),
        ("2", "1", 2, at()),
        ("3", "3", 1, at(1, days=14)),
        ("4", "4", 1, at(2, days=14)),
    ]
    assert_rows_equal(run("repeat_contact_rate", desk), expected_weeks)
    assert_rows_equal(run("recurring_issue_groups", desk), expected_issues)


def test_repeat_contact_rate_handles_ties_duplicates_and_nulls(run):
    desk = Desk()
    for key, customer_id, day, agent_id, tags in (
        ("other team first", "a", 0, 900, "A"),
        ("tie 1", "a", 1, 101, "A"),
        ("tie 2", "a", 1, 101, "B"),
        ("other team later", "a", 8, 900, "B"),
        ("last tie 1", "b", 0, 101, "A"),
        ("last tie 2", "b", 0, 101, "A"),
        ("untagged", "c", 7, 101, ""),
        ("between", "c", 8, 900, ""),
        ("untagged again", "c", 9, 101, ""),
        ("anonymous", None, 1, 101, "A"),
        ("undated", "b", None, 101, "A"),
        (None, "b", 1, 101, "A"),
        ("corrected", "b", 2, 101, "A"),
    ):
        created_at = None if day is None else at(days=day)
        for _ in range(2):
            desk.conversation(
                key,
                created_at=created_at,
                assignee=make_party_json(agent_id),
                tags=make_tags_json(*tags) if tags else None,
            )
            desk.message(
                key, "user", at(), id=key, author=make_party_json(customer_id, "user")
            )
    desk.message("corrected", "admin", at(), id="corrected")
    assert_rows_equal(
        run("repeat_contact_rate", desk),
        [(WEEK, 4, 2, 2, 1, 50), (NEXT_WEEK, 2, 1, 1, 0, 50)],
    )


def test_repeat_contact_rate_counts_distinct_customers_per_week(run):
    desk = Desk()
    for i in range(42):
        desk.conversation(
            str(i), created_at=at(days=i / 2), tags=make_tags_json(str(i % 14))
        )
        desk.message(str(i), "user", at())
    expected = [
        (WEEK, 14, 1, 14, 14, 100),
        (NEXT_WEEK, 14, 1, 14, 14, 100),
        (THIRD_WEEK, 14, 1, 13, 0, 1300 / 14),
    ]
    assert_rows_equal(run("repeat_contact_rate", desk), expected)


def test_hourly_slots_across_dst_transition(run):
    desk = Desk()
    week_before = date(2025, 3, 24)
    week_after = date(2025, 3, 31)
    for key, time_parts in enumerate(
        [(30, 0, 59, 59), (30, 1), (30, 22), (31, 5), (31, 5), (31, 17)]
    ):
        desk.conversation(str(key), created_at=datetime(2025, 3, *time_parts))

    expected_heatmap = [
        (week_before, 7, 1, 1),
        (week_before, 7, 3, 1),
        (week_after, 1, 0, 1),
        (week_after, 1, 7, 2),
        (week_after, 1, 19, 1),
    ]
    assert_rows_equal(run("local_time_heatmap", desk), expected_heatmap)
    assert_rows_equal(
        run("weekly_peak_slots", desk),
        [
            (week_before, 7, 0, 1, 100 / 3, None),
            (week_after, 1, 5, 2, TWO_THIRDS_PCT, -139),
        ],
    )
    weekday_volume = run("weekday_volume", desk).filter("other_hours > 0")
    assert_rows_equal(
        weekday_volume, [(0, "Lun", False, 1, 2, True), (6, "Dim", True, 0, 3, False)]
    )

    daily_totals = [(2, 2, True), *[(0, 0, False)] * 5, (0, 2, False)]
    grid = [
        (day, hour, 0, 0, False, *totals)
        for day, totals in enumerate(daily_totals)
        for hour in range(7, 19)
    ]
    assert_rows_equal(
        run("local_planning_grid", desk),
        [(0, 7, 2, 1, True, *daily_totals[0]), *grid[1:]],
    )


def test_spike_alert_triggers_at_exactly_twice_baseline(run):
    desk = Desk()
    for tag, volumes in (
        ("A", [2, 2, 1, 1, 3]),
        ("B", [2, 2, 2, 1, 3]),
        ("too early", [0, 0, 0, 9]),
    ):
        for week, volume in enumerate(volumes):
            for i in range(volume):
                desk.conversation(
                    f"{tag}{week}{i}",
                    created_at=at(days=7 * week),
                    tags=make_tags_json(tag),
                )
    assert_rows_equal(
        run("tag_spike_alerts", desk), [(at(days=28).date(), "A", 3, 1.5, 2)]
    )


def test_loads_around_monday_snapshot_cutoff(run):
    desk = Desk()
    on_time_batch = {"_sdc_batched_at": at(-3600, days=7)}
    late_batch = {"_sdc_batched_at": at(-3599, days=7)}
    desk.conversation("1", conversation_rating=rated(2), **on_time_batch)
    duplicate_row = desk.conversation("2", **late_batch)
    desk.export_all()
    desk.conversation("1", conversation_rating=rated(5), **late_batch)
    desk.conversation("1", _sdc_extracted_at=None, **late_batch)
    desk.conversation(None, **late_batch)
    desk.tables["raw_conversations"].append(duplicate_row)
    desk.export("export_conversations", "9" + "," * 17)

    expected_history = [
        ("1", 1, 2, at(1), at(3), False),
        ("1", 2, 5, at(3), None, True),
        ("2", 1, None, at(2), None, True),
    ]
    expected_reconciliation = [
        ("1", 1, 3, "outdated"),
        ("2", 1, 2, "current"),
        ("9", 1, 0, "unknown"),
    ]
    assert_rows_equal(
        run("monday_snapshot_drift", desk), [(WEEK, 1, 1, 0, 2, 1, 1, 1, 0)]
    )
    assert_rows_equal(
        run("load_batch_audit", desk),
        [("raw_conversations", NEXT_WEEK, 6, 1, 1, 2, 1, 1, 7 * DAY_SECONDS - 3601)],
    )
    assert_rows_equal(
        run("conversation_history", desk).drop("state", "priority", "assignee_id"),
        expected_history,
    )
    assert_rows_equal(run("export_reconciliation", desk), expected_reconciliation)


def test_csat_confidence_intervals_and_source_value_profile(run):
    agents = run("agent_csat_confidence", make_response_time_desk())
    intervals = agents.select(
        "agent_id",
        "rated",
        F.round("share_low", 3),
        F.round("share_high", 3),
        "verdict",
    )
    unrated_agents = [(agent_id, 0, None, None, "no_data") for agent_id in (103, 104)]
    assert_rows_equal(
        intervals,
        [
            (101, 3, 0.208, 0.939, "unclear"),
            (102, 1, 0, 0.793, "unclear"),
            *unrated_agents,
        ],
    )

    priorities = (
        run("source_value_profile", make_response_time_desk())
        .filter("field = 'priority'")
        .drop("field")
    )
    assert_rows_equal(
        priorities,
        [
            ("priority", 2, 200 / 7, at(1), at(2), True),
            (None, 5, 500 / 7, at(3), at(7), False),
        ],
    )


def test_waiting_queue_ranks_priority_conversations_first(run):
    desk = Desk()
    desk.conversation("1", state="snoozed", waiting_since=at(-100), snoozed_until=at(4))
    desk.conversation("2", state="snoozed", waiting_since=at(-100), snoozed_until=at(5))
    desk.conversation("3", state="open", waiting_since=at(), priority="priority")
    desk.conversation("4", state="closed", waiting_since=at(-500))
    expected = [
        ("3", True, 4, False, 1),
        ("1", False, 104, True, 2),
        ("2", False, 104, False, 3),
    ]
    assert_rows_equal(
        run("waiting_queue_aging", desk).drop("assignee_id", "is_support"), expected
    )


def test_week_over_week_changes_skip_empty_weeks(run):
    desk = Desk()
    for key, (days, agent_id, rating) in enumerate(
        [(0, 101, 5), (0, 101, 1), (0, 102, 5), (0, 102, 5), (14, 101, 5)]
    ):
        desk.conversation(
            str(key),
            created_at=at(days=days),
            assignee=make_party_json(agent_id),
            conversation_rating=rated(rating),
        )
    desk.message("4", "user", at())
    desk.message("4", "admin", at(600))

    effects = [
        ("agent", "101", 1, 1, 2, 1, 37.5, -6.25),
        ("agent", "102", 0, 0, 2, 2, 0, -6.25),
    ]
    effects += [("topic", "", 1, 1, 4, 3, 25, 0)]
    assert_rows_equal(
        run("weekly_change_drivers", desk),
        [(THIRD_WEEK, "csat", *row[:2], WEEK, *row[2:]) for row in effects],
    )
    assert_rows_equal(
        run("team_week_changes", desk)
        .filter(col("previous_week") == WEEK)
        .select("metric", "delta", "trend"),
        [
            ("csat_pos", 25, "better"),
            ("avg_score", 1, "better"),
            ("frt_pct", 0, "stable"),
            ("med_frt", 10, "worse"),
            ("rating_pct", 0, "stable"),
        ],
    )


def test_roster_edit_validation_reports_each_rule_violation(run):
    desk = Desk()
    edits = [
        ("upsert", 101, "X"),
        ("upsert", 101, "x" * 100),
        ("upsert", 101, "x" * 101),
        ("remove", 999, None),
    ]
    for edit_id, (kind, agent_id, name) in enumerate(
        [*edits, ("upsert", 102, None), ("Remove", None, None)]
    ):
        edit = {"edit_id": edit_id, "edited_at": agent_id and at(), "edit_kind": kind}
        desk.tables["roster_edits"].append(
            edit | {"agent_id": agent_id, "agent_name": name}
        )
    first_edit_by_rule = {
        "superseded": 0,
        "long_name": 2,
        "unknown_removal": 3,
        "null_name": 4,
    }
    first_edit_by_rule |= dict.fromkeys(["null_id", "null_time", "bad_kind"], 5)
    assert_rows_equal(
        run("roster_edit_validation", desk),
        [(rule, 1, edit_id) for rule, edit_id in first_edit_by_rule.items()],
    )


def test_dashboard_mean_includes_outlier_rating(run):
    desk = Desk()
    for key, rating in enumerate([1e15, 4]):
        desk.conversation(str(key), conversation_rating=rated(rating))
    assert run("dashboard_team_weeks", desk).first().avg_score == 500_000_000_000_002
    assert (
        run("dashboard_agent_weeks", desk).filter("conv > 0").first().score
        == 500_000_000_000_002
    )
