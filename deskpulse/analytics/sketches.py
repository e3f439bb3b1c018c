"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    xxhash64,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.operators.parsing import with_parsed
from deskpulse.plans import current, default
from deskpulse.sources.tables import HelpDesk

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A rank error of about 0.07 percent at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 4096

# 2^14 registers, for a standard error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def estimate_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate response time percentiles by week and agent. Subtotals merge the KLL sketches to avoid a rescan."""
    keys = ["week_start", "agent_id"]
    responses = default.get_dated_team_facts(facts).filter(col("frt_seconds") > 0)
    sketches = responses.groupBy(*keys).agg(
        count("*").alias("responses"),
        kll_sketch_agg_bigint("frt_seconds", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = sketches.cube(*keys).agg(
        F.sum("responses").alias("responses"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("double").alias(name)
        for name, rank in PERCENTILES.items()
    ]
    return merged.select(*keys, "responses", *estimates)


def estimate_customers(raw_events: DataFrame) -> DataFrame:
    """Estimate weekly, four-week and cumulative distinct customers, shuffling only one sketch per task and week."""
    is_customer_message = fields.is_event_type(
        fields.MESSAGE
    ) & fields.author_type().eqNullSafe(fields.CUSTOMER)
    messages = with_parsed(
        raw_events.filter(col("created_at").isNotNull() & is_customer_message),
        fields.author_id(),
    )
    # Hash the IDs because the HLL sketch ignores empty strings, which are valid IDs here.
    weekly_sketches = (
        messages.filter(col("author_id").isNotNull())
        .groupBy(times.week_start())
        .agg(
            hll_sketch_agg(xxhash64("author_id"), DISTINCT_SKETCH_BITS).alias("sketch")
        )
    )
    cumulative_window = Window.orderBy(unix_date("week_start"))
    four_week_window = cumulative_window.rangeBetween(-21, Window.currentRow)
    return weekly_sketches.select(
        "week_start",
        hll_sketch_estimate("sketch").alias("customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(four_week_window)).alias(
            "customers_4w"
        ),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "customers_to_date"
        ),
    )


def estimate_frequent_tags(
    conversations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every tag with at least `min_share` of all occurrences, and none with less than half of that.

    The sketch's count error is at most 3.5 * total / tracked tags. Tracking 20 / `min_share` tags keeps the
    error below a quarter of `min_share`, so the threshold can be set midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    tags = conversations.select(explode("tag_names").alias("tag_name"))
    summary = tags.agg(
        call_function(
            "approx_top_k", col("tag_name"), lit(top_k), lit(max_tracked)
        ).alias("leaders"),
        count("*").alias("total_occurrences"),
    )
    top_tags = summary.select(
        inline("leaders").alias("tag_name", "estimate"), "total_occurrences"
    )
    return top_tags.filter(
        col("estimate") >= 0.75 * min_share * col("total_occurrences")
    )


@job
def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per week, per agent and overall."""
    return estimate_percentiles(default.conversation_facts(spark, data_dir))


@job
def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers who sent a message per week, over a rolling four weeks and to date."""
    return estimate_customers(HelpDesk(spark, data_dir).events)


@job
def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags across the help desk without keeping a count for every rare tag."""
    return estimate_frequent_tags(
        current.conversations(HelpDesk(spark, data_dir).conversations, fields.tag_set())
    )
