"""Conversation assignment history, reconstructed from the event log rather than the final assignee."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import named
from deskpulse.functions.fields import ASSIGNMENT, CLOSE
from deskpulse.operators import ordered
from deskpulse.operators.joins import flag_team, filter_to_team
from deskpulse.operators.quantiles import summarize
from deskpulse.plans import current
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk


def _filter_assignment_events(events: DataFrame) -> DataFrame:
    return events.filter(fields.is_event_type(ASSIGNMENT, CLOSE))


def build_assignment_intervals(events: DataFrame) -> DataFrame:
    """Return one interval per assignment to an agent or inbox, ending at the next assignment or closure."""
    return _build_intervals(materialize(_filter_assignment_events(events)))


def _build_intervals(materialized_events: DataFrame) -> DataFrame:
    next_event = ordered.lead_value(struct("created_at", "part_group"))
    events_with_end = ordered.scan_materialized(
        materialized_events, ["conversation_id"], current.EVENT_ORDER, end=next_event
    )
    end_type = col("end.part_group")
    end_reason = (
        when(end_type == ASSIGNMENT, "reassigned")
        .when(end_type == CLOSE, "closed")
        .otherwise("open")
    )
    return events_with_end.filter(col("target_id").isNotNull()).select(
        "event_id",
        "conversation_id",
        col("target_id").alias("holder_id"),
        col("created_at").alias("started_at"),
        col("end.created_at").alias("ended_at"),
        end_reason.alias("end_reason"),
        times.seconds_between("created_at", "end.created_at").alias("held_seconds"),
    )


def build_agent_intervals(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return assignment intervals for roster agents. Open intervals end at the latest event of any type."""
    assignment_events, max_event_time = current.materialize_with_max_event_time(
        events, _filter_assignment_events
    )
    return filter_to_team(
        _build_intervals(assignment_events), roster, "holder_id"
    ).select(
        "conversation_id",
        col("holder_id").alias("agent_id"),
        "started_at",
        coalesce("ended_at", max_event_time).alias("ended_at"),
    )


def compute_weekly_workload(intervals: DataFrame) -> DataFrame:
    """Aggregate assignments, conversations and assigned hours by week and agent.

    Each interval is split into at most three segments: its first week, its last week and the full weeks in between.
    The middle segment is exploded into weeks only after aggregation. No other interval of the same conversation
    overlaps those weeks, so the distinct counts are additive.
    """
    first_week = times.week_start("started_at")
    last_week = times.week_start("ended_at")
    second_week = date_add(first_week, 7)

    def build_segment(from_week: Column, to_week: Column, is_start: bool) -> Column:
        week_end = times.start_of_day(date_add(from_week, 7))
        duration = times.exact_seconds_between(
            greatest("started_at", times.start_of_day(from_week)),
            least("ended_at", week_end),
        )
        return struct(
            *named(
                {
                    "from_week": from_week,
                    "to_week": to_week,
                    "is_start": lit(is_start),
                    "held": duration,
                }
            )
        )

    segments = array(
        build_segment(first_week, first_week, is_start=True),
        when(
            second_week < last_week,
            build_segment(second_week, date_sub(last_week, 7), is_start=False),
        ),
        when(
            first_week < last_week, build_segment(last_week, last_week, is_start=False)
        ),
    )
    return (
        intervals.select("agent_id", "conversation_id", inline(segments))
        .filter(col("is_start") | (col("held") > 0))
        .groupBy("agent_id", "from_week", "to_week")
        .agg(
            count_if("is_start").alias("assignments"),
            count_distinct("conversation_id").alias("conversations"),
            F.sum("held").alias("held"),
        )
        .withColumn(
            "week_start", explode(times.week_starts_between("from_week", "to_week"))
        )
        .groupBy("week_start", "agent_id")
        .agg(
            F.sum("assignments").alias("assignments"),
            F.sum("conversations").alias("conversations"),
            (F.sum("held").cast("double") / times.HOUR).alias("held_hours"),
        )
    )


def compute_daily_peak_concurrency(intervals: DataFrame) -> DataFrame:
    """Return the peak number of concurrent assignments per agent and day, and when it was first reached.

    Uses a sweep line with +1 for each start and -1 for each end. The running total is valid from one change up to,
    but excluding, the next, which may be days later.
    """
    endpoints = array(
        struct(col("started_at").alias("at"), lit(1).alias("step")),
        struct(col("ended_at").alias("at"), lit(-1).alias("step")),
    )
    deltas = (
        intervals.select("agent_id", inline(endpoints))
        .groupBy("agent_id", "at")
        .agg(F.sum("step").alias("step"))
    )
    running_totals = ordered.scan(
        deltas,
        ["agent_id"],
        ["at"],
        before=ordered.sum_before("step"),
        until=ordered.lead_value("at"),
    )
    days = sequence(
        times.to_date("at"),
        times.to_date(col("until") - expr("INTERVAL 1 MICROSECOND")),
    )
    reached_at = greatest("at", times.start_of_day("work_date"))
    return (
        running_totals.withColumn("held", col("before") + col("step"))
        .filter(col("held") > 0)
        .withColumn("work_date", explode(days))
        .groupBy("agent_id", "work_date")
        .agg(
            F.max("held").alias("peak"),
            min_by(reached_at, struct(-col("held"), "at")).alias("peak_at"),
        )
    )


def find_handoffs(events: DataFrame) -> DataFrame:
    """Return one row per assignee change, with the time spent with the previous assignee and a hand-back flag."""
    assignments = current.scan_in_event_order(
        events.filter(col("target_id").isNotNull()),
        from_id=ordered.previous("target_id"),
    )
    changes = current.scan_in_event_order(
        assignments.filter(~col("target_id").eqNullSafe(col("from_id"))),
        held_since=ordered.previous("created_at"),
        next_id=ordered.lead_value("target_id"),
    )
    return changes.filter(col("from_id").isNotNull()).select(
        "conversation_id",
        "from_id",
        col("target_id").alias("to_id"),
        times.seconds_between("held_since", "created_at").alias("seconds"),
        col("next_id").eqNullSafe(col("from_id")).alias("is_returned"),
    )


def summarize_handoffs(handoffs: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate handoffs by source and target assignee."""
    handoffs = materialize(handoffs)
    pair_keys = ["from_id", "to_id"]
    agg_exprs = {"handoffs": count("*"), "returned": count_if("is_returned")}
    stats = summarize(
        handoffs,
        pair_keys,
        agg_exprs,
        col("seconds"),
        {"median_seconds": 0.5},
        fine_grained=True,
    )
    conversation_counts = handoffs.groupBy(*pair_keys).agg(
        count_distinct("conversation_id").alias("conversations")
    )
    matrix = stats.join(conversation_counts, pair_keys).select(
        *pair_keys, "handoffs", "conversations", "returned", "median_seconds"
    )
    return flag_team(
        flag_team(matrix, roster, "from_id", "from_team"), roster, "to_id", "to_team"
    )


def _load_events(desk: HelpDesk) -> DataFrame:
    return current.events(desk.events, "part_group", fields.target_id())


@job
def assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each conversation's assignment intervals with assignee, start time, end time and end reason."""
    raw_events = HelpDesk(spark, data_dir).events
    return build_assignment_intervals(
        current.events(
            raw_events,
            "part_group",
            fields.target_id(),
            keep=fields.is_event_type(ASSIGNMENT, CLOSE),
        )
    )


@job
def agent_assignment_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's weekly workload from all assignments, including conversations later reassigned."""
    desk = HelpDesk(spark, data_dir)
    return compute_weekly_workload(
        build_agent_intervals(_load_events(desk), desk.roster)
    )


@job
def agent_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily peak number of concurrently assigned conversations."""
    desk = HelpDesk(spark, data_dir)
    return compute_daily_peak_concurrency(
        build_agent_intervals(_load_events(desk), desk.roster)
    )


@job
def handoff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handoff counts, median time to handoff and direct hand-backs for each pair of assignees."""
    desk = HelpDesk(spark, data_dir)
    assignments = current.events(
        desk.events, fields.target_id(), keep=fields.is_event_type(ASSIGNMENT)
    )
    return summarize_handoffs(find_handoffs(assignments), desk.roster)
