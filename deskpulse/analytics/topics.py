"""Tag analysis for detecting product faults and poor service. A conversation counts once for each of its tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.functions.columns import coalesce_zero
from deskpulse.functions.ratios import percent
from deskpulse.operators.joins import join_lookup
from deskpulse.operators.quantiles import summarize
from deskpulse.plans import current, default
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets


def find_spikes(
    conversations: DataFrame,
    baseline_weeks: int = 4,
    min_conversations: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Find weeks in which a tag's volume is at least `min_ratio` times its average in the preceding calendar weeks."""
    first_eligible_week = date_add(
        conversations.agg(F.min("week_start")).scalar(), 7 * baseline_weeks
    )
    counts = (
        conversations.select("week_start", explode("tag_names").alias("tag_name"))
        .groupBy("week_start", "tag_name")
        .agg(count("*").alias("conversations"))
    )
    window = (
        Window.partitionBy("tag_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    return (
        counts.withColumn(
            "baseline",
            coalesce_zero(F.sum("conversations").over(window)) / baseline_weeks,
        )
        .filter(col("week_start") >= first_eligible_week)
        .filter(
            col("conversations")
            >= greatest(lit(min_conversations), col("baseline") * min_ratio)
        )
        .withColumn("ratio", try_divide("conversations", "baseline"))
    )


def compute_service_metrics_by_tag(facts: DataFrame) -> DataFrame:
    """Aggregate the team's CSAT and response metrics by tag. `facts` must have `tag_names`."""
    team_facts = facts.filter(col("is_support") & col("conversation_id").isNotNull())
    tagged = team_facts.withColumn("tag_name", explode("tag_names"))
    return summarize(
        tagged,
        ["tag_name"],
        default.counts(),
        default.positive_response_seconds(),
        fine_grained=True,
    ).select(
        "tag_name",
        "conversations",
        "rated",
        "replied",
        percent("positive", "rated").alias("positive_pct"),
        percent("within_sla", "replied").alias("sla_pct"),
        col("median").alias("median_frt_seconds"),
    )


def compute_tag_cooccurrence(conversations: DataFrame, min_count: int = 2) -> DataFrame:
    """Return tag pairs that co-occur in at least `min_count` conversations, with their lift.

    Avoids a self-join on conversations. Identical tag sets are deduplicated and weighted by frequency, and tags
    below `min_count` are pruned before pair generation, which does not affect the result. Large sets are exploded
    one tag at a time, directly into a partial aggregation.
    """
    set_counts = (
        conversations.filter(size("tag_names") > 0)
        .groupBy("tag_names")
        .agg(count("*").alias("weight"))
    )
    tag_sets = materialize(
        set_counts.withColumn("set_id", monotonically_increasing_id())
    )
    exploded_tags = tag_sets.select(
        "set_id", "weight", explode("tag_names").alias("tag")
    )
    frequent_tags = (
        exploded_tags.groupBy("tag")
        .agg(F.sum("weight").alias("count"))
        .filter(col("count") >= min_count)
    )
    pruned_sets = (
        join_lookup(exploded_tags, frequent_tags, "tag", how="inner")
        .groupBy("set_id", "weight")
        .agg(sort_array(collect_list(struct("tag", "count"))).alias("tags"))
    )
    pairs = (
        pruned_sets.select("weight", "tags", posexplode("tags").alias("index", "a"))
        .select(
            "weight",
            "a",
            explode(F.slice("tags", col("index") + 2, size("tags"))).alias("b"),
        )
        .groupBy(
            col("a.tag").alias("tag_a"),
            col("b.tag").alias("tag_b"),
            col("a.count").alias("count_a"),
            col("b.count").alias("count_b"),
        )
        .agg(F.sum("weight").alias("together"))
        .filter(col("together") >= min_count)
    )
    total_tagged = tag_sets.agg(F.sum("weight").cast("double")).scalar()
    lift = (
        col("together")
        * total_tagged
        / (col("count_a").cast("double") * col("count_b"))
    )
    return pairs.select(
        "tag_a", "tag_b", "together", "count_a", "count_b", lift.alias("lift")
    )


@job
def tag_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in weekly tag volume, which may indicate a product fault."""
    return find_spikes(
        current.get_dated_team_conversations(
            HelpDesk(spark, data_dir), fields.tag_set()
        )
    )


@job
def tag_service_quality(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report the team's response times and CSAT by tag."""
    return compute_service_metrics_by_tag(
        default.load_facts(HelpDesk(spark, data_dir), targets, fields.tag_set())
    )


@job
def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring tag pairs and their lift."""
    return compute_tag_cooccurrence(
        current.team_conversations(HelpDesk(spark, data_dir), fields.tag_set())
    )
