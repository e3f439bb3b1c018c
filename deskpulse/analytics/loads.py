"""Ingestion analytics: load audits, source value profiling, change history and metric drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import is_true, named
from deskpulse.functions.ratios import percent
from deskpulse.operators import ordered
from deskpulse.operators.joins import filter_by_keys, filter_to_team
from deskpulse.operators.versions import latest, load_order
from deskpulse.shared_folder import materialize
from deskpulse.sources.schemas import DOCUMENTED_VALUES
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets

MEETING_HOUR = 8


def audit_loads(raw_df: DataFrame) -> DataFrame:
    """Count a raw table's duplicates, new ids, stale versions and updates per load date."""
    records = raw_df.withColumn("load_date", times.to_date("_sdc_batched_at"))
    daily_stats = records.groupBy("load_date").agg(
        count("*").alias("loaded"),
        count_if(col("id").isNull()).alias("null_ids"),
        F.max(
            times.whole_seconds_between("_sdc_extracted_at", "_sdc_batched_at")
        ).alias("max_delay_seconds"),
    )
    versions = records.filter(col("id").isNotNull()).select(
        "id", "_sdc_sequence", "_sdc_extracted_at", "load_date"
    )
    # Most ids are loaded once and only need counting. Retain reloaded ids so their versions can be sorted.
    reloaded_id = when(F.min("_sdc_sequence") < F.max("_sdc_sequence"), col("id"))
    first_loads = materialize(
        versions.groupBy("id")
        .agg(
            min_by("load_date", "_sdc_sequence").alias("load_date"),
            reloaded_id.alias("reloaded_id"),
        )
        .groupBy("load_date", col("reloaded_id").alias("id"))
        .count()
    )
    reloads = ordered.scan(
        filter_by_keys(versions, first_loads.select("id").dropna()).distinct(),
        ["id"],
        ["_sdc_sequence"],
        newest=ordered.max_before(load_order()),
    )
    reload_counts = reloads.groupBy("load_date").agg(
        count_if(col("newest") > load_order()).alias("stale"),
        count_if(col("newest") < load_order()).alias("updates"),
    )
    count_cols = ["new_ids", "stale", "updates"]
    duplicate_count = (
        col("loaded") - col("null_ids") - col("new_ids") - col("stale") - col("updates")
    )
    return (
        daily_stats.join(
            first_loads.groupBy("load_date").agg(F.sum("count").alias("new_ids")),
            "load_date",
            "left",
        )
        .join(reload_counts, "load_date", "left")
        .fillna(0, count_cols)
        .select(
            "load_date",
            "loaded",
            "null_ids",
            duplicate_count.alias("copies"),
            *count_cols,
            "max_delay_seconds",
        )
    )


def profile_values(raw_df: DataFrame, **categorical_cols: Column) -> DataFrame:
    """Profile a raw table's categorical columns, reporting each value's share and its first and last load times."""
    unpivoted = raw_df.select(*named(categorical_cols), "_sdc_batched_at").unpivot(
        "_sdc_batched_at", list(categorical_cols), "field", "value"
    )
    value_stats = unpivoted.groupBy("field", "value").agg(
        count("*").alias("row_count"),
        F.min("_sdc_batched_at").alias("first_batched_at"),
        F.max("_sdc_batched_at").alias("last_batched_at"),
    )
    checks = [
        when(col("field") == name, col("value").isin(DOCUMENTED_VALUES[name]))
        for name in categorical_cols
    ]
    return value_stats.select(
        "field",
        "value",
        "row_count",
        percent("row_count", raw_df.agg(count("*")).scalar()).alias("share_pct"),
        "first_batched_at",
        "last_batched_at",
        is_true(coalesce(*checks)).alias("documented"),
    )


def build_history(raw_conversations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each conversation's state, priority, assignee and rating."""
    extractions = latest(
        raw_conversations.filter(
            col("id").isNotNull() & col("_sdc_extracted_at").isNotNull()
        ),
        [
            col("id").alias("conversation_id"),
            col("_sdc_extracted_at").alias("valid_from"),
        ],
        [
            struct("state", "priority", fields.assignee_id(), fields.rating()).alias(
                "tracked"
            )
        ],
        order="_sdc_sequence",
    )
    scan_keys = (["conversation_id"], ["valid_from"])
    with_previous = ordered.scan(
        extractions, *scan_keys, before=ordered.previous("tracked")
    )
    changes = with_previous.filter(~col("tracked").eqNullSafe(col("before"))).drop(
        "before"
    )
    periods = ordered.scan(
        changes,
        *scan_keys,
        earlier=ordered.row_index(),
        valid_to=ordered.lead_value("valid_from"),
    )
    return periods.select(
        "conversation_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "tracked.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def measure_drift(
    raw_conversations: DataFrame, roster: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compare each week's team metrics as of the following Monday's meeting with their final values.

    Rows are first aggregated to one per conversation and meeting, so each window partition is bounded by the
    number of weeks, regardless of how often the conversation was loaded.
    """
    shifted_load_time = col("_sdc_batched_at") - expr(
        f"INTERVAL {MEETING_HOUR} HOURS 1 MICROSECOND"
    )
    version = struct(
        load_order(), times.week_start(), fields.assignee_id(), fields.rating()
    )
    weekly_versions = (
        raw_conversations.filter(col("id").isNotNull())
        .groupBy("id", times.week_start(shifted_load_time).alias("seen_from"))
        .agg(F.max(version).alias("newest"))
    )
    version_window = Window.partitionBy("id").orderBy("seen_from")
    snapshots = weekly_versions.withColumns(
        {
            "seen": F.max("newest").over(version_window),
            "seen_until": lead("seen_from").over(version_window),
        }
    )

    week = col("seen.week_start")
    is_final = col("seen_until").isNull()
    is_meeting_snapshot = (col("seen_from") <= week) & (
        is_final | (week < col("seen_until"))
    )
    selected_snapshots = snapshots.filter(
        week.isNotNull() & (is_meeting_snapshot | is_final)
    ).select("id", "seen.*", is_meeting_snapshot.alias("then"), is_final.alias("final"))
    conversations = (
        filter_to_team(selected_snapshots, roster)
        .groupBy("id", "week_start")
        .agg(
            *(
                F.max(when(col(snapshot), struct("rating"))).alias(snapshot)
                for snapshot in ("then", "final")
            )
        )
    )

    def build_metrics(snapshot: str) -> list[Column]:
        return [
            count(snapshot).alias(f"conversations_{snapshot}"),
            count(f"{snapshot}.rating").alias(f"rated_{snapshot}"),
            count_if(col(f"{snapshot}.rating") >= targets.positive_rating).alias(
                f"positive_{snapshot}"
            ),
        ]

    return conversations.groupBy("week_start").agg(
        *build_metrics("then"),
        *build_metrics("final"),
        count_if(col("then").isNull()).alias("added"),
        count_if(col("final").isNull()).alias("dropped"),
    )


@job
def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily loads for new ids, redeliveries, stale versions and load latency."""
    desk = HelpDesk(spark, data_dir)
    conversations, events = (
        audit_loads(desk.table(name)).select(lit(name).alias("table_name"), "*")
        for name in ("raw_conversations", "raw_parts")
    )
    return conversations.union(events)


@job
def source_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile categorical source columns to detect undocumented values before a filter drops them."""
    desk = HelpDesk(spark, data_dir)
    conversations = profile_values(
        desk.conversations, state=col("state"), priority=col("priority")
    )
    events = profile_values(
        desk.events, part_group=col("part_group"), author_type=fields.author_type()
    )
    return conversations.union(events)


@job
def conversation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each conversation's state, priority, assignee and rating."""
    history = build_history(HelpDesk(spark, data_dir).conversations)
    return Warehouse(spark, output_dir).replace("conversation_history", history)


@job
def monday_snapshot_drift(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Measure how late-arriving data, ratings and reassignments changed each week's metrics after its meeting."""
    desk = HelpDesk(spark, data_dir)
    return measure_drift(desk.conversations, desk.roster, targets)
