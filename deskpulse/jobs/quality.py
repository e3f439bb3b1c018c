"""Data quality checks to run before publishing. Violations are counted and stored, but never fail the job."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, json_text, times
from deskpulse.functions.columns import (
    ColumnLike,
    as_column,
    is_true,
    named,
    coalesce_zero,
)
from deskpulse.operators.joins import broadcast_if_small, join_lookup
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.versions import load_order
from deskpulse.plans import default
from deskpulse.shared_folder import materialize_as_table
from deskpulse.sources.schemas import DOCUMENTED_VALUES
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently

CONVERSATION_RULES = (
    "conversation_null_id",
    "conversation_repeated_id",
    "conversation_null_time",
    "unknown_state",
    "broken_rating_json",
    "broken_tags_json",
    "rating_out_of_range",
)
EVENT_RULES = (
    "event_null_key",
    "event_repeated_id",
    "event_orphan",
    "unknown_author_type",
)
FACT_RULES = ("negative_frt",)


def _find_rule_violations(
    rows: DataFrame, **rules: tuple[Column, ColumnLike]
) -> DataFrame:
    """Evaluate all rules in one pass. Each rule is a (failure condition, value to report) pair."""
    checks = [
        when(
            is_violation,
            struct(
                lit(rule).alias("rule"), as_column(value).cast("string").alias("value")
            ),
        )
        for rule, (is_violation, value) in rules.items()
    ]
    row_count = col("row_count") if "row_count" in rows.columns else lit(1).cast("long")
    check_results = rows.select(
        "id", "_sdc_sequence", row_count.alias("row_count"), inline(array(*checks))
    )
    return check_results.filter(col("rule").isNotNull())


def _find_duplicate_ids(id_stats: DataFrame, rule: str) -> DataFrame:
    duplicate_counts = id_stats.filter(col("id").isNotNull()).withColumn(
        "row_count", col("rows") - 1
    )
    return _find_rule_violations(
        duplicate_counts, **{rule: (col("row_count") > 0, "id")}
    )


def _is_undocumented(value: Column, field: str) -> Column:
    return ~is_true(value.isin(DOCUMENTED_VALUES[field]))


def _is_malformed_json(column: str) -> Column:
    return (col(column) != "") & ~json_text.is_json(column)


def compute_conversation_stats(conversations: DataFrame) -> DataFrame:
    """Compute the row count (`rows`) and latest sequence number for each conversation `id`."""
    return conversations.groupBy("id").agg(
        count("*").alias("rows"), F.max("_sdc_sequence").alias("_sdc_sequence")
    )


def compute_event_stats(events: DataFrame) -> DataFrame:
    """Compute the aggregates for cross-row event rules with one scan and one shuffle of the event log.

    The result has one row per conversation id with its first message timestamps, plus a separate row for each
    duplicated event `id`. The `rows` column sums to the event log's row count.
    """
    is_human = col("sender") != fields.BOT
    message = struct(
        load_order(),
        "conversation_id",
        "created_at",
        col("sender").alias("author_type"),
    )
    parsed_events = with_parsed(events, fields.sender()).withColumn(
        "message", when(is_human, message)
    )
    max_sequence = F.max("_sdc_sequence").alias("_sdc_sequence")
    is_event_group = grouping("id") == 0
    key_stats = parsed_events.groupingSets(
        [["id"], ["conversation_id"]], "id", "conversation_id"
    ).agg(
        when(is_event_group, count("*")).otherwise(0).alias("rows"),
        when(is_event_group, F.max("message")).alias("latest"),
        max_sequence,
    )
    return (
        key_stats.select("*", "latest.created_at", "latest.author_type")
        .groupBy(
            coalesce("conversation_id", "latest.conversation_id").alias(
                "conversation_id"
            ),
            when(col("rows") > 1, col("id")).alias("id"),
        )
        .agg(
            F.sum("rows").alias("rows"),
            max_sequence,
            *named(default.first_message_aggregates())
        )
    )


def find_failures(
    conversations: DataFrame,
    events: DataFrame,
    conversation_stats: DataFrame,
    event_stats: DataFrame,
) -> DataFrame:
    """Return one row per raw row and violated rule, with the offending `value`.

    `conversation_stats` and `event_stats` are the materialized results of `compute_conversation_stats` and
    `compute_event_stats`. `id` and `_sdc_sequence` identify the raw row. Duplicates of an id are reported in a
    single row; `row_count` is the number of raw rows each result row represents.
    """
    frt_seconds = times.whole_seconds_between(
        F.min("first_user_at"), F.min("first_admin_at")
    )
    response_times = event_stats.groupBy(col("conversation_id").alias("id")).agg(
        frt_seconds.alias("frt_seconds")
    )
    orphan_keys = response_times.join(conversation_stats, "id", "left_anti").selectExpr(
        "id AS conversation_id", "true AS is_orphan"
    )
    violation_dfs = [
        _find_rule_violations(
            with_parsed(conversations, fields.rating()),
            conversation_null_id=(col("id").isNull(), "id"),
            conversation_null_time=(col("created_at").isNull(), "created_at"),
            unknown_state=(_is_undocumented(col("state"), "state"), "state"),
            broken_rating_json=(
                _is_malformed_json("conversation_rating"),
                "conversation_rating",
            ),
            broken_tags_json=(_is_malformed_json("tags"), "tags"),
            rating_out_of_range=(~col("rating").between(1, 5), "conversation_rating"),
        ),
        _find_rule_violations(
            join_lookup(
                events,
                broadcast_if_small(materialize_as_table(orphan_keys)),
                "conversation_id",
            ),
            event_orphan=(col("is_orphan"), "conversation_id"),
            event_null_key=(
                col("id").isNull() | col("conversation_id").isNull(),
                "conversation_id",
            ),
            unknown_author_type=(
                _is_undocumented(fields.author_type(), "author_type"),
                "author",
            ),
        ),
        _find_duplicate_ids(conversation_stats, "conversation_repeated_id"),
        _find_duplicate_ids(event_stats, "event_repeated_id"),
        _find_rule_violations(
            response_times.join(conversation_stats, "id"),
            negative_frt=(col("frt_seconds") < 0, "frt_seconds"),
        ),
    ]
    return reduce(DataFrame.union, violation_dfs)


def summarize_failures(
    failures: DataFrame, conversation_stats: DataFrame, event_stats: DataFrame
) -> DataFrame:
    """Return the checked and failed row counts for each rule, including rules with no violations."""
    stats_by_rules = {
        CONVERSATION_RULES: conversation_stats,
        EVENT_RULES: event_stats,
        FACT_RULES: conversation_stats.withColumn("rows", lit(1)),
    }
    checked_counts = [
        stats.agg(coalesce_zero(F.sum("rows")).alias("checked")).select(
            explode(lit(list(rules))).alias("rule"), "checked"
        )
        for rules, stats in stats_by_rules.items()
    ]
    failed_counts = failures.groupBy("rule").agg(F.sum("row_count").alias("failed"))
    report = (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "rule", "left")
        .withColumn("failed", coalesce_zero("failed"))
    )
    return report.withColumn("passed", col("failed") == 0)


@job
def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check raw tables for null keys, duplicates, malformed JSON, invalid values, orphans and negative response times."""
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    conversation_stats, event_stats = run_concurrently(
        spark,
        lambda: materialize_as_table(compute_conversation_stats(desk.conversations)),
        lambda: materialize_as_table(compute_event_stats(desk.events)),
    )
    failures = warehouse.replace(
        "quality_failures",
        find_failures(desk.conversations, desk.events, conversation_stats, event_stats),
    )
    return warehouse.replace(
        "quality_report", summarize_failures(failures, conversation_stats, event_stats)
    )
