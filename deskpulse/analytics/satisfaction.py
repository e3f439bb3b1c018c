"""Customer satisfaction (CSAT) analysis: low ratings, confidence intervals, response times and remark terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    sqrt,
    try_divide,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times, words
from deskpulse.functions.columns import named
from deskpulse.functions.ratios import percent
from deskpulse.operators.joins import join_lookup
from deskpulse.plans import current, default
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

Z_95 = 1.96

# Inclusive upper bound of each first response time band, in seconds.
RESPONSE_BANDS = {
    "within_5m": 300,
    "within_15m": 900,
    "within_1h": 3600,
    "within_8h": 28800,
}


def prepare_for_review(conversations: DataFrame, events: DataFrame) -> DataFrame:
    """Return rated conversations with their customer message, agent message and assignment counts."""
    counts = {
        "customer_messages": count_if(fields.sent_by(fields.CUSTOMER)),
        "agent_messages": count_if(fields.sent_by(fields.AGENT)),
        "assignments": count_if(fields.is_event_type(fields.ASSIGNMENT)),
    }
    review_df = conversations.select(
        "conversation_id",
        times.week_start(),
        "agent_id",
        "agent_name",
        col("rating").cast("int").alias("stars"),
        "remark",
        "tag_names",
    )
    matched_events = join_lookup(
        events, review_df.select("conversation_id"), "conversation_id", how="left_semi"
    )
    activity = matched_events.groupBy("conversation_id").agg(*named(counts))
    return review_df.join(activity, "conversation_id", "left").fillna(0, list(counts))


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds for a proportion, or nulls if there are no trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * try_divide(trials - successes, trials) + z * z / 4)
    lower = when(successes > 0, (centre - margin) / (trials + z * z)).when(
        trials > 0, 0.0
    )
    upper = when(successes < trials, (centre + margin) / (trials + z * z)).when(
        trials > 0, 1.0
    )
    return lower, upper


def compare_with_goal(
    conversations: DataFrame, roster: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute each roster agent's positive rating share and compare its 95% confidence interval with the goal."""
    counts = conversations.groupBy(col("assignee_id").alias("agent_id")).agg(
        count("*").alias("conversations"),
        count("rating").alias("rated"),
        count_if(col("rating") >= targets.positive_rating).alias("positive"),
    )
    lower, upper = wilson_interval(col("positive"), col("rated"))
    goal = targets.csat_goal_pct / 100
    verdict = (
        when(col("rated") == 0, "no_data")
        .when(col("share_low") > goal, "above")
        .when(col("share_high") < goal, "below")
        .otherwise("unclear")
    )
    return (
        roster.join(counts, "agent_id", "left")
        .fillna(0)
        .withColumns(
            {
                "positive_share": try_divide("positive", "rated"),
                "share_low": lower,
                "share_high": upper,
            }
        )
        .withColumn("verdict", verdict)
    )


def compute_satisfaction_by_response_band(facts: DataFrame) -> DataFrame:
    """Aggregate the team's ratings by first response time band."""
    band = when(~col("has_reply"), "no_reply").when(
        default.positive_response_seconds().isNull(), "no_valid_time"
    )
    for name, max_seconds in RESPONSE_BANDS.items():
        band = band.when(col("frt_seconds") <= max_seconds, name)
    rated_count = count("csat_rating")
    return (
        facts.filter("is_support")
        .groupBy(band.otherwise("slower").alias("band"))
        .agg(
            count("*").alias("conversations"),
            rated_count.alias("rated"),
            percent(rated_count, count("*")).alias("rating_pct"),
            percent(count_if("csat_positive"), rated_count).alias("positive_pct"),
            avg("csat_rating").alias("avg_rating"),
        )
    )


def summarize_ratings_by_term(
    conversations: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Aggregate ratings by remark term, counting each term once per remark."""
    remarks = conversations.filter(
        col("rating").isNotNull() & col("remark").isNotNull()
    )
    terms = remarks.select(
        "rating", words.distinct_terms(words.normalize_text("remark")).alias("terms")
    )
    unhappy_count = count_if(col("rating") < targets.positive_rating)
    return (
        terms.select("rating", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("remarks"),
            unhappy_count.alias("unhappy"),
            percent(unhappy_count, count("*")).alias("unhappy_pct"),
            avg("rating").alias("avg_rating"),
        )
    )


@job
def low_rating_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the team's one- and two-star conversations with their remark, tags, agent and activity counts."""
    desk = HelpDesk(spark, data_dir)
    columns = ["created_at", fields.rating(), fields.remark(), fields.tag_set()]
    low_rated = current.team_conversations(
        desk, *columns, keep=fields.rating().isin(*fields.LOW_RATINGS)
    )
    return prepare_for_review(
        low_rated, current.events(desk.events, "part_group", fields.sender())
    )


@job
def agent_csat_confidence(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report whether each agent is significantly above or below the CSAT goal, accounting for small samples."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.conversations(
        desk.conversations, fields.assignee_id(), fields.rating()
    )
    return compare_with_goal(conversations, desk.roster, targets)


@job
def csat_by_response_band(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report CSAT and the percentage of conversations rated, by first response time band."""
    return compute_satisfaction_by_response_band(
        default.conversation_facts(spark, data_dir, targets)
    )


@job
def remark_terms(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report ratings by remark term to identify terms associated with dissatisfaction."""
    desk = HelpDesk(spark, data_dir)
    return summarize_ratings_by_term(
        current.team_conversations(desk, fields.rating(), fields.remark()), targets
    )
