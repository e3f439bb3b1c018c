"""Build the dashboard's JSON report from the conversation and event CSV exports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sequence,
    sort_array,
    struct,
)

from deskpulse.catalog import job
from deskpulse.functions.labels import SHORT_DAY_NAMES
from deskpulse.jobs.ingest import ingest
from deskpulse.plans import dashboard, dashboard_tags
from deskpulse.sources import exports
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently
from deskpulse.targets import DEFAULTS, Targets


def _collect_sorted_list(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def build_weekly_records(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Build one nested record per week. Array sizes are bounded by the roster size and the number of top tags."""
    team = dashboard.build_team_weeks(facts)
    header_columns = ["week_start", "position", "week_label"]
    agents = dashboard.agent_weeks(facts, roster)
    agent_lists = agents.groupBy("week_start").agg(
        _collect_sorted_list(*agents.drop("week_start").columns).alias("agents")
    )
    tags = dashboard_tags.build_top_tag_weeks(dashboard_tags.count_tags(facts))
    tag_lists = tags.groupBy("week_start").agg(
        _collect_sorted_list("tag_rank", "tag_name", "occurrences").alias("tags")
    )
    return (
        team.select(
            *header_columns, struct(*team.drop(*header_columns).columns).alias("team")
        )
        .join(dashboard.count_stars(facts), "week_start")
        .join(agent_lists, "week_start")
        .join(tag_lists, "week_start", "left")
        .withColumn("tags", coalesce("tags", array()))
    )


def build_heatmap_record(facts: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Build a single record with the day labels, office hours and an array of hourly volumes for each day."""
    days = (
        dashboard.build_office_hours_heatmap(facts, targets)
        .groupBy("day_of_week")
        .agg(
            _collect_sorted_list("hour_of_day", "conversations")["conversations"].alias(
                "volumes"
            )
        )
    )
    return days.agg(
        lit(SHORT_DAY_NAMES).alias("days"),
        sequence(lit(targets.first_office_hour), lit(targets.last_office_hour)).alias(
            "hours"
        ),
        _collect_sorted_list("day_of_week", "volumes")["volumes"].alias(
            "conversations"
        ),
    )


def write_report(
    facts: DataFrame,
    roster: DataFrame,
    warehouse: Warehouse,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Replace the JSON folders `report/weeks` and `report/heatmap`, and return the weekly records as written."""
    weeks, _heatmap = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            "report/weeks",
            build_weekly_records(facts, roster),
            "json",
        ),
        partial(
            warehouse.replace,
            "report/heatmap",
            build_heatmap_record(facts, targets),
            "json",
        ),
    )
    return weeks


@job
def dashboard_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
    conversations_csv: str | None = None,
    events_csv: str | None = None,
) -> DataFrame:
    """Write the dashboard's JSON report from the two CSV exports, and return the flattened weekly records."""
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    conversations, events = run_concurrently(
        spark,
        partial(ingest, desk, exports.CONVERSATIONS, warehouse, conversations_csv),
        partial(ingest, desk, exports.EVENTS, warehouse, events_csv),
    )
    staged = dashboard.stage_conversations(
        exports.accepted(conversations), desk.roster, targets
    )
    facts = dashboard.build_facts(
        dashboard.filter_reportable(staged), exports.accepted(events), targets
    )
    weeks = write_report(
        warehouse.replace("dashboard_facts", facts), desk.roster, warehouse, targets
    )
    return weeks.select(
        "week_start",
        "position",
        "week_label",
        "team.*",
        "stars",
        col("agents.conv").alias("agent_conv"),
        col("tags.tag_name").alias("top_tags"),
        col("tags.occurrences").alias("tag_counts"),
    )
