"""Conversation and message volumes and arrival patterns."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, try_divide, when

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import coalesce_zero, integer_divide
from deskpulse.functions.ratios import percent
from deskpulse.operators import series
from deskpulse.operators.joins import join_lookup
from deskpulse.operators.quantiles import summarize
from deskpulse.plans import current, default
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets

CUBE_DIMENSIONS = ("week_start", "agent_id", "is_priority")


def find_peak_slots(conversations: DataFrame) -> DataFrame:
    """Find each week's peak UTC hour and its shift from the previous week, breaking ties by the earliest hour."""
    slots = conversations.groupBy(
        "week_start", times.iso_weekday(), times.hour_of_day()
    ).count()
    slot = struct("day_of_week_iso", "hour_of_day")
    weekly_peaks = slots.groupBy("week_start").agg(
        min_by(slot, struct(-col("count"), slot)).alias("peak"),
        F.max("count").alias("conversations"),
        percent(F.max("count"), F.sum("count")).alias("share_pct"),
    )
    hour_of_week = col("peak.day_of_week_iso") * 24 + col("peak.hour_of_day")
    shift = hour_of_week - series.lag_week(hour_of_week)
    return weekly_peaks.select(
        "week_start", "peak.*", "conversations", "share_pct", shift.alias("shift_hours")
    )


def count_local_slots(conversations: DataFrame, time_zone: str) -> DataFrame:
    """Count conversations by week, weekday and hour in the given time zone."""
    local_times = conversations.select(
        times.to_local_time("created_at", time_zone).alias("created_at")
    )
    slots = local_times.groupBy(
        times.week_start().alias("local_week_start"),
        times.iso_weekday(),
        times.hour_of_day(),
    )
    return slots.agg(F.count("*").alias("conversations"))


def fill_planning_grid(slots: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Build a zero-filled weekday by office hour grid from `count_local_slots`, with peak flags and daily totals."""
    grid = slots.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        integer_divide(col("id"), 24).cast("int").alias("day_of_week"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
    )
    by_slot = slots.groupBy(
        (col("day_of_week_iso") - 1).alias("day_of_week"), "hour_of_day"
    )
    count = coalesce_zero("count")
    is_office_hour = col("hour_of_day").between(
        targets.first_office_hour, targets.last_office_hour
    )

    def sum_by_day(hour_filter: Column) -> Column:
        return F.sum(when(hour_filter, count).otherwise(0)).over(
            Window.partitionBy("day_of_week")
        )

    def is_peak(metric: Column) -> Column:
        return (metric > 0) & (metric == series.largest(metric))

    return (
        grid.join(
            by_slot.agg(F.sum("conversations").alias("count")), grid.columns, "left"
        )
        .withColumns(
            {
                "day_conversations": sum_by_day(is_office_hour),
                "day_other_hours": sum_by_day(~is_office_hour),
            }
        )
        .filter(is_office_hour)
        .select(
            *grid.columns,
            count.alias("conversations"),
            try_divide(count, series.largest(count)).alias("intensity"),
            is_peak(count).alias("is_peak"),
            "day_conversations",
            "day_other_hours",
            is_peak(col("day_conversations")).alias("is_busiest_day"),
        )
    )


def count_messages(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Count customer and agent messages in the given conversations by the week they were sent."""
    keys = ["week_start", "author_type"]
    per_author = (
        messages.filter(fields.sent_by(fields.CUSTOMER, fields.AGENT))
        .groupBy(
            times.week_start(),
            col("sender").alias("author_type"),
            "conversation_id",
            "author_id",
        )
        .agg(
            F.count("*").alias("messages"),
            count_if("has_attachments").alias("with_attachments"),
        )
    )
    # Grouping sets yield a row per conversation and per author in one pass, so no distinct counts are needed.
    subtotals = (
        join_lookup(
            per_author,
            conversations.select("conversation_id"),
            "conversation_id",
            how="inner",
        )
        .groupingSets(
            [[*keys, "conversation_id"], [*keys, "author_id"]],
            *keys,
            "conversation_id",
            "author_id",
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("with_attachments").alias("with_attachments"),
        )
    )
    is_conversation = col("conversation_id").isNotNull()
    return subtotals.groupBy(*keys).agg(
        F.sum(when(is_conversation, col("messages"))).alias("messages"),
        F.count("conversation_id").alias("conversations"),
        F.count("author_id").alias("authors"),
        F.sum(when(is_conversation, col("with_attachments"))).alias("with_attachments"),
        F.max(when(is_conversation, col("messages"))).alias(
            "busiest_conversation_messages"
        ),
    )


def build_cube(facts: DataFrame) -> DataFrame:
    """Aggregate the team's metrics for every subset of `CUBE_DIMENSIONS`, with an exact median per subtotal."""
    subsets = [
        subset
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    cube = summarize(
        default.get_dated_team_facts(facts).select("*", fields.is_priority()),
        CUBE_DIMENSIONS,
        default.counts() | {"rating_sum": F.sum("csat_rating")},
        default.positive_response_seconds(),
        subtotals=subsets,
        fine_grained=True,
    )
    return cube.select(
        *CUBE_DIMENSIONS,
        *default.COUNT_COLUMNS,
        try_divide("rating_sum", "rated").alias("avg_rating"),
        col("median").alias("median_frt_seconds"),
    )


@job
def weekly_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's peak hour and its week-over-week shift."""
    return find_peak_slots(
        current.get_dated_team_conversations(HelpDesk(spark, data_dir))
    )


@job
def local_time_heatmap(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Count new conversations by week, weekday and hour in the team's time zone, accounting for DST."""
    return count_local_slots(
        current.get_dated_team_conversations(HelpDesk(spark, data_dir)),
        targets.time_zone,
    )


@job
def local_planning_grid(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the full office hours grid in the team's time zone, with peak flags and daily totals."""
    return fill_planning_grid(local_time_heatmap(spark, data_dir, targets), targets)


@job
def weekly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the team's weekly message volume, with the maximum per conversation to help detect message loops."""
    desk = HelpDesk(spark, data_dir)
    messages = current.messages(
        desk.events, fields.author_id(), fields.has_attachments()
    )
    return count_messages(current.team_conversations(desk), messages)


@job
def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Write the team's KPIs by week, agent and priority, with all subtotals, to the warehouse for reporting."""
    cube = build_cube(default.conversation_facts(spark, data_dir, targets))
    return Warehouse(spark, output_dir).replace("kpi_cube", cube)
