"""Build the default model's conversation tag table and its weekly topic and rating marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.ratios import percent
from deskpulse.operators.joins import flag_team
from deskpulse.plans import default
from deskpulse.plans.dashboard import STARS
from deskpulse.shared_folder import materialize_as_table
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, publish_views


def _with_share(counts: DataFrame) -> DataFrame:
    share = percent("conversations", "base").alias("share_pct")
    return counts.select("week_start", "item", "conversations", "base", share)


def build_weekly_tag_counts(conversations: DataFrame) -> DataFrame:
    """Count conversations by week and tag, with each tag's share of all conversations that week."""
    tagged = conversations.select("week_start", explode("tag_names").alias("item"))
    counts = tagged.groupBy("week_start", "item").agg(count("*").alias("conversations"))
    weekly_totals = conversations.groupBy(col("week_start").alias("week")).agg(
        count("*").alias("base")
    )
    # The totals have one row per week, so they are small enough to broadcast.
    return _with_share(
        counts.join(broadcast(weekly_totals), col("week_start").eqNullSafe(col("week")))
    )


def build_weekly_rating_counts(conversations: DataFrame) -> DataFrame:
    """Count conversations by week and star rating (or `other`), with their share of the week's rated conversations."""
    rating = col("csat_rating")
    bucket_conditions = {str(stars): rating == stars for stars in STARS} | {
        "other": ~rating.isin(*STARS)
    }
    counts = map_from_arrays(
        lit(list(bucket_conditions)), array(*map(count_if, bucket_conditions.values()))
    )
    weekly_counts = conversations.groupBy("week_start").agg(
        counts.alias("counts"), count(rating).alias("base")
    )
    return _with_share(
        weekly_counts.select("*", explode("counts").alias("item", "conversations"))
    )


@job
def topic_rating_marts_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and publish all conversation tags and the team's weekly topic and rating marts, and return both marts."""
    desk = HelpDesk(spark, data_dir)
    flagged = flag_team(
        default.stage_conversations(desk.conversations, fields.tag_set()), desk.roster
    )
    staged = materialize_as_table(
        flagged.select(
            "conversation_id",
            times.week_start(),
            "is_support",
            "csat_rating",
            "tag_names",
        )
    )
    tags = staged.select(
        "conversation_id",
        "week_start",
        "is_support",
        explode("tag_names").alias("tag_name"),
    )
    tables = Warehouse(spark, output_dir).replace_all(
        {
            "default_conversation_tags": tags,
            "default_tag_weeks": build_weekly_tag_counts(staged.filter("is_support")),
            "default_rating_weeks": build_weekly_rating_counts(
                staged.filter("is_support")
            ),
        }
    )
    publish_views(tables)
    topics = tables["default_tag_weeks"].select(lit("tags").alias("mart"), "*")
    return topics.union(tables["default_rating_weeks"].select(lit("ratings"), "*"))
