"""Test the three reporting models against hand-calculated results for ten conversations."""

from datetime import date

import pytest

from deskpulse import HelpDesk, Targets
from deskpulse.plans import dashboard, dashboard_tags, default, layered
from tests.checks import assert_rows_equal, get_final_plan, settings
from tests.desks import Desk, at, make_party_json, rated, make_tags_json

WEEK = date(2024, 12, 30)


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    builder = Desk()
    # Assignee, rating, and each author type's message time in seconds after creation. The malformed JSON is synthetic.
    conversations = {
        "1": (make_party_json(101), rated(5), {"bot": 0, "user": 10, "admin": 310}),
        "2": (make_party_json("101"), rated(4), {"user": 0, "admin": 301}),
        "3": (make_party_json(102), rated(3), {"user": 5}),
        "4": (make_party_json(102), None, {"admin": 20, "user": 60}),
        "5": (make_party_json(102), '{"rating"', {"admin": 30}),
        "6": ("101", rated(1), {"user": 0, "admin": 60}),
        "7": (make_party_json(103), None, {"user": 0, "Admin": 90}),
        "8": (make_party_json(101), rated(2), {"user": 0, "admin": 120}),
        "9": (make_party_json(900), rated(5), {"user": 0, "admin": 10}),
    }
    for key, (assignee, rating, messages) in conversations.items():
        builder.conversation(key, assignee=assignee, conversation_rating=rating)
        for sender, seconds in messages.items():
            builder.message(key, sender, at(seconds))
    builder.conversation("8", conversation_rating=rated(5))
    end_of_sunday = at(15 * 3600 - 1, days=6)
    builder.conversation("10", created_at=end_of_sunday)
    builder.message("10", "user", end_of_sunday)
    builder.message("10", "admin", end_of_sunday)
    return HelpDesk(spark, builder.save(tmp_path_factory.mktemp("ten")))


def test_default_model(desk):
    facts_df = default.load_facts(desk)
    assert_rows_equal(
        facts_df.filter("is_support").select(
            "conversation_id", "frt_seconds", "sla_met"
        ),
        [
            ("1", 300, True),
            ("2", 301, False),
            ("4", -40, True),
            ("8", 120, True),
            ("10", 0, True),
        ]
        + [(key, None, False) for key in "357"],
    )
    assert_rows_equal(
        default.team_weeks(facts_df), [(WEEK, 8, 0, 4, 4.25, 75.0, 5.0, 33.3, 1)]
    )
    assert_rows_equal(
        default.count_by_weekday_hour(facts_df, desk.roster), [(1, 9, 7), (0, 23, 1)]
    )


def test_layered_model(desk):
    metrics_df = layered.load_metrics(desk)
    expected_seconds = {
        "1": 310,
        "2": 301,
        "4": 20,
        "5": 30,
        "6": 60,
        "7": 90,
        "8": 120,
        "9": 10,
        "10": 0,
    }
    responses_df = layered.get_first_responses(metrics_df).select(
        "conversation_id", "first_response_seconds"
    )
    assert_rows_equal(responses_df, [*expected_seconds.items(), ("8", 120)])
    assert_rows_equal(
        layered.team_weeks(metrics_df),
        [(WEEK, 10, 10, 0, 6, 3.33, 60.0, 7, 77.8, 1.5, 1.9, 1)],
    )


def test_dashboard_model(desk):
    facts_df = dashboard.load_facts(desk)
    assert_rows_equal(
        dashboard.build_team_weeks(facts_df),
        [(WEEK, 1, "30 déc – 5 jan 2025", 9, 5, 0, 60, 3.8, 43, 3.5)],
    )
    assert_rows_equal(dashboard.count_stars(facts_df), [(WEEK, [0, 1, 1, 1, 2])])
    assert_rows_equal(
        dashboard.build_office_hours_heatmap(facts_df).filter("conversations > 0"),
        [(0, 9, "Lun", 8, 1.0, True)],
    )


@pytest.mark.parametrize(("undefined_as_zero", "filler"), [(True, 0.0), (False, None)])
def test_undefined_as_zero_applies_only_to_active_agents(
    desk, undefined_as_zero, filler
):
    agent_weeks_df = dashboard.agent_weeks(
        dashboard.load_facts(desk), desk.roster, undefined_as_zero
    )
    assert_rows_equal(
        agent_weeks_df.filter("agent_id >= 103").drop("week_start", "agent_name"),
        [(103, 1, None, filler, None, filler), (104, 0, None, None, None, None)],
    )


def test_metrics_respect_custom_targets(desk):
    targets = Targets(
        sla_seconds=120, positive_rating=5, first_office_hour=22, last_office_hour=23
    )
    assert_rows_equal(
        default.team_weeks(default.load_facts(desk, targets)).select(
            "positive_pct", "sla_pct"
        ),
        [(50.0, 16.7)],
    )
    heatmap = dashboard.build_office_hours_heatmap(
        dashboard.load_conversations(desk), targets
    ).collect()
    assert len(heatmap) == 14
    assert [(slot.day_label, slot.hour_of_day) for slot in heatmap if slot.is_peak] == [
        ("Dim", 23)
    ]


def test_tag_trends_are_empty_without_tags(desk):
    assert dashboard_tags.top_tag_trends(desk.spark, desk.location).isEmpty()


def test_default_model_rounds_half_up_and_dashboard_rounds_half_even(spark, tmp_path):
    builder = Desk()
    for i in range(8):
        builder.conversation(str(i), conversation_rating=rated(5 if i == 0 else 1))
    for key, minutes in (("0", 8.2), ("1", 8.3)):
        builder.message(key, "user", at())
        builder.message(key, "admin", at(minutes * 60))
    desk = HelpDesk(spark, builder.save(tmp_path))

    assert_rows_equal(
        default.team_weeks(default.load_facts(desk)).select(
            "positive_pct", "median_frt_min"
        ),
        [(12.5, 8.3)],
    )
    assert_rows_equal(
        dashboard.build_team_weeks(dashboard.load_facts(desk)).select(
            "csat_pos", "med_frt"
        ),
        [(12, 8.2)],
    )


def test_message_is_retained_when_reloaded_as_non_message_event(spark, tmp_path):
    builder = Desk()
    builder.message("1", "user", at(), id="5")
    builder.event("1", "Close", at(9), id="5")
    assert_rows_equal(
        default.staged_messages(spark, builder.save(tmp_path)),
        [("5", "1", at(), "user")],
    )


def test_top_tags_breaks_ties_by_name(spark, tmp_path):
    builder = Desk()
    builder.conversation("1", tags=make_tags_json(*"zzfedcb"))
    expected = [("z", 1, 2), ("b", 2, 1), ("c", 3, 1), ("d", 4, 1), ("e", 5, 1)]
    assert_rows_equal(dashboard_tags.top_tags(spark, builder.save(tmp_path)), expected)


def test_default_model_ignores_duplicates_and_row_order(spark, awkward_dir):
    desk = HelpDesk(spark, awkward_dir)
    conversations_df, events_df = (
        df.union(df).repartition(5) for df in (desk.conversations, desk.events)
    )
    first_messages_df = default.find_first_messages(default.stage_messages(events_df))
    replayed_df = default.build_facts(
        default.stage_conversations(conversations_df), first_messages_df, desk.roster
    )
    assert_rows_equal(replayed_df, default.load_facts(desk).collect())


def test_weekly_report_scans_once_prunes_columns_and_broadcasts_roster(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            default.team_weeks(default.load_facts(HelpDesk(spark, sample_dir)))
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (events_scan,) = (scan for scan in scans if "part_group" in scan)

    assert len(scans) == 3
    assert "EqualTo(part_group,Message)" in events_scan
    assert "attachments" not in plan and "tags" not in plan
    assert "BroadcastHashJoin [assignee_id" in plan
