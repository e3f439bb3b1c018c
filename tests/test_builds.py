"""Test the tables written by the full builds, roster jobs and data quality checks."""

import pytest

from deskpulse import HelpDesk
from deskpulse.jobs import builds, quality, roster_updates, topic_marts
from deskpulse.plans import roster
from tests.checks import (
    assert_rows_equal,
    run_sql_definition,
    inspecting_plans,
    stopping_at,
)
from tests.desks import Desk, at, rated

MARTS = {
    "default_team_weeks": "weekly_report_build",
    "default_agent_weeks": "agent_weekly_kpis",
    "default_weekday_hours": "volume_heatmap",
    "layered_team_weeks": "layered_model_build",
    "layered_agent_weeks": "layered_agent_weekly",
    "layered_heatmap": "layered_weekly_heatmap",
}
VIEWS = {
    "default_conversations": "staged_conversations",
    "default_messages": "staged_messages",
    "default_first_messages": "first_messages",
    "default_facts": "conversation_facts",
    "layered_conversations": "layered_staged_conversations",
    "layered_events": "layered_staged_events",
    "layered_first_responses": "layered_first_responses",
    "layered_metrics": "layered_conversation_metrics",
}


def test_invalid_roster_fails_build_before_any_write(spark, awkward_dir, warehouse):
    agents = roster.create_roster(
        spark, {1: "x" * 101, 2: None, None: "x" * 100}
    ).union(roster.create_roster(spark, {1: "A"}))
    expected = [("null_id", 1), ("repeated_id", 1), ("null_name", 1), ("long_name", 1)]
    assert_rows_equal(roster.count_violations(agents), expected)
    with pytest.raises(roster.InvalidRosterError, match="repeated_id"):
        builds.build_layered_model(HelpDesk(spark, awkward_dir), agents, warehouse)
    assert warehouse.finished_tables("") == []


def test_roster_merge_is_idempotent(spark, tmp_path, warehouse):
    desk = Desk({101: "Agent A", 102: "Agent B"})
    desk.conversation("1", assignee='{"id": 900}')
    desk.conversation("2", assignee='{"id": 102}')
    edits = [
        ("upsert", 101, "Early"),
        ("upsert", 101, " Late"),
        ("remove", 102, None),
        ("upsert", 900, "New"),
        ("upsert", None, None),
    ]
    desk.tables["roster_edits"] = [
        {
            "edit_id": edit_id,
            "edited_at": at(),
            "edit_kind": kind,
            "agent_id": agent_id,
            "agent_name": name,
        }
        for edit_id, (kind, agent_id, name) in enumerate(edits)
    ]
    help_desk = HelpDesk(spark, desk.save(tmp_path))

    restated = roster_updates.roster_merge_and_restate(
        spark, help_desk.location, warehouse.root
    )
    expected = [
        (101, " Late", "renamed", 0),
        (102, "Agent B", "removed", 0),
        (900, "New", "added", 1),
    ]
    assert_rows_equal(restated.drop("rated", "within_sla"), expected)
    assert_rows_equal(
        warehouse.read("default_agent_weeks").select("agent_name"), [("New",)]
    )
    quarantine = warehouse.read(roster_updates.QUARANTINE_TABLE).select(
        "edit_id", "broken_rules"
    )
    assert_rows_equal(quarantine, [(4, ["null_id", "null_name"])])
    merged = warehouse.read("default_roster")
    assert_rows_equal(
        roster.apply_changes(roster.plan_changes(merged, help_desk.roster_edits)),
        merged.collect(),
    )


def test_quality_failures_are_stored_with_violated_rule(spark, tmp_path, warehouse):
    desk = Desk()
    desk.conversation("1", conversation_rating=rated(6))
    desk.conversation("1", state="Closed")
    desk.message("1", "admin", at())
    desk.message("1", "user", at(40))
    desk.message("2", "user", at(), id="77")

    report = quality.data_quality_report(spark, desk.save(tmp_path), warehouse.root)
    expected = [
        ("1", 1, 1, "rating_out_of_range", rated(6)),
        ("1", 2, 1, "unknown_state", "Closed"),
        ("1", 2, 1, "conversation_repeated_id", "1"),
        ("1", 2, 1, "negative_frt", "-40"),
        ("77", 5, 1, "event_orphan", "2"),
    ]
    assert_rows_equal(warehouse.read("quality_failures"), expected)
    assert_rows_equal(warehouse.read("quality_report"), report.collect())


def test_quality_report_scans_event_log_twice(spark, awkward_dir):
    plans = []
    with inspecting_plans(plans.append):
        quality.data_quality_report(spark, awkward_dir)
    assert (
        sum(
            "FileScan" in line and "author#" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 2
    )


def test_topic_marts_recover_from_interrupted_build_and_are_published(
    spark, awkward_dir, warehouse
):
    with stopping_at("default_rating_weeks"):
        topic_marts.topic_rating_marts_build(spark, awkward_dir, warehouse.root)
    marts = topic_marts.topic_rating_marts_build(spark, awkward_dir, warehouse.root)

    assert_rows_equal(
        marts, run_sql_definition("topic_rating_marts_build", awkward_dir).fetchall()
    )
    tags = run_sql_definition(
        "latest_conversations",
        awkward_dir,
        "conversation_id, unnest(list_distinct(tag_names))",
    )
    assert_rows_equal(
        spark.table("default_conversation_tags").select("conversation_id", "tag_name"),
        tags.fetchall(),
    )
