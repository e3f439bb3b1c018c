"""The dashboard's tag metrics. Each tag on each loaded row counts as one occurrence, and names are matched exactly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    row_number,
    try_divide,
)

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.functions.ratios import percent
from deskpulse.operators import ordered, series
from deskpulse.plans import dashboard
from deskpulse.sources.tables import HelpDesk

TOP_TAGS = 5
CHART_TAGS = 3
CHART_WEEKS = 8


def _visible_tag_names() -> Column:
    return F.filter("tag_list", fields.is_visible)


def flatten_tags(conversations: DataFrame) -> DataFrame:
    """Explode staged team conversations into one row per tag, excluding blank names."""
    team = conversations.filter("is_support")
    return team.select(
        "conversation_id", "week_start", explode(_visible_tag_names()).alias("tag_name")
    )


def count_tags(conversations: DataFrame) -> DataFrame:
    """Count occurrences per week and tag. Untagged rows count under a null name, so every observed week appears."""
    tags = dashboard.filter_reportable(conversations).select(
        "week_start", explode_outer(_visible_tag_names()).alias("tag_name")
    )
    return tags.groupBy("week_start", "tag_name").agg(count("*").alias("occurrences"))


def rank_within_weeks(counts: DataFrame) -> DataFrame:
    """Rank all tags within each week. Tag cardinality grows with volume, so large weeks are split across tasks."""
    ranked = ordered.scan(
        counts.filter(col("tag_name").isNotNull()),
        ["week_start"],
        [-col("occurrences"), "tag_name"],
        ahead=ordered.row_index(),
        week_total=ordered.total("occurrences"),
    )
    return ranked.select(
        *counts.columns,
        percent("occurrences", "week_total").alias("share_pct"),
        (col("ahead") + 1).cast("int").alias("week_rank"),
        (col("ahead") < TOP_TAGS).alias("in_top_five"),
    )


def get_top_tags(counts: DataFrame, limit: int = TOP_TAGS) -> DataFrame:
    """Return the most frequent tags across all weeks, breaking ties by name."""
    # Sorting the null name last, instead of filtering first, lets the plan reuse one shuffle of `counts`.
    order = [col("tag_name").isNull(), desc("total"), "tag_name"]
    top_n_tags = (
        counts.groupBy("tag_name")
        .agg(F.sum("occurrences").alias("total"))
        .orderBy(*order)
        .limit(limit)
    )
    ranked = top_n_tags.select(
        "tag_name", series.position(*order).alias("tag_rank"), "total"
    )
    return ranked.filter(col("tag_name").isNotNull())


def build_top_tag_weeks(counts: DataFrame, limit: int = TOP_TAGS) -> DataFrame:
    """Return the occurrences of the top tags in every observed week, filling gaps with 0."""
    top_n_tags = get_top_tags(counts, limit)
    joined = counts.withColumnRenamed("tag_name", "any_name").join(
        top_n_tags, col("any_name") == col("tag_name"), "left"
    )
    observed = joined.select("week_start", "tag_name", "occurrences")
    return series.densify_weeks(observed, top_n_tags, "tag_name").fillna(
        0, ["occurrences"]
    )


def build_top_tag_trends(
    weeks: DataFrame, chart_tags: int = CHART_TAGS, chart_weeks: int = CHART_WEEKS
) -> DataFrame:
    """Add the weekly delta, ratio to the weekly maximum and trend chart flag to `build_top_tag_weeks` output."""
    recency_rank = row_number().over(
        Window.partitionBy("tag_name").orderBy(desc("week_start"))
    )
    weekly_max = F.max("occurrences").over(Window.partitionBy("week_start"))
    return weeks.select(
        "tag_name",
        "week_start",
        "tag_rank",
        "total",
        "occurrences",
        (col("occurrences") - series.lag_week("occurrences", "tag_name")).alias(
            "delta"
        ),
        try_divide("occurrences", weekly_max).alias("proportion"),
        ((col("tag_rank") <= chart_tags) & (recency_rank <= chart_weeks)).alias(
            "in_chart"
        ),
    )


def _load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tags(dashboard.load_conversations(HelpDesk(spark, data_dir)))


@job
def conversation_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for tag reporting, with one row per tag on a team conversation."""
    return flatten_tags(dashboard.load_conversations(HelpDesk(spark, data_dir)))


@job
def tag_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's weekly count, share and rank."""
    return rank_within_weeks(_load_counts(spark, data_dir))


@job
def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's five most frequent tags across all weeks."""
    return get_top_tags(_load_counts(spark, data_dir))


@job
def top_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly counts and week-over-week changes for the five most frequent tags."""
    return build_top_tag_trends(build_top_tag_weeks(_load_counts(spark, data_dir)))
