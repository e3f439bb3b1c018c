"""Risk models for first-response SLA misses and customer dissatisfaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log2, when

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import ColumnLike, as_column
from deskpulse.functions.fields import AGENT, ASSIGNMENT, CLOSE, CUSTOMER
from deskpulse.learning.classifier import train_and_test, traits
from deskpulse.plans import current, default
from deskpulse.plans.opening_hours import with_business_clock
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets


def _log2_bucket(value: ColumnLike) -> Column:
    """Return floor(log2(value)) for positive values, and null otherwise."""
    return when(as_column(value) > 0, floor(log2(value)))


def build_sla_miss_examples(
    facts: DataFrame, calendar: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build examples from the team's conversations with a positive first response time.

    Features are limited to what is known at the customer's first message.
    """
    responded = default.get_dated_team_facts(facts).filter(col("frt_seconds") > 0)
    with_deadline = responded.withColumn(
        "due_at", col("first_user_at") + times.seconds(targets.sla_seconds)
    )
    local_time = times.to_local_time("first_user_at", targets.time_zone)
    return with_business_clock(with_deadline, calendar, due="due_at").select(
        "conversation_id",
        "week_start",
        (~col("sla_met")).alias("label"),
        traits(
            agent="agent_id",
            priority=fields.is_priority(),
            open_when_due="due.is_open",
            weekday=times.iso_weekday(local_time),
            hour=times.hour_of_day(local_time),
        ),
    )


def build_dissatisfaction_examples(
    conversations: DataFrame, events: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build examples from conversation attributes and event history. The rating is used only for the label."""
    event_features = events.groupBy("conversation_id").agg(
        times.whole_seconds_between(
            current.first_message_time(CUSTOMER), current.first_message_time(AGENT)
        ).alias("wait"),
        count_if(fields.sent_by(AGENT)).alias("replies"),
        count_if(fields.is_event_type(ASSIGNMENT)).alias("assignments"),
        count_if(fields.is_event_type(CLOSE)).alias("closures"),
        (
            current.last_message_time(CUSTOMER)
            > F.min(when(fields.is_event_type(CLOSE), col("created_at")))
        ).alias("reopened"),
    )
    enriched = conversations.join(event_features, "conversation_id", "left").fillna(
        0, ["replies", "assignments", "closures"]
    )
    return enriched.select(
        "conversation_id",
        "week_start",
        (col("rating") < targets.positive_rating).alias("label"),
        traits(
            agent="agent_id",
            priority="is_priority",
            first_wait=_log2_bucket("wait"),
            answered=col("replies") > 0,
            assignments=_log2_bucket("assignments"),
            closures=_log2_bucket("closures"),
            reopened="reopened",
        ),
    )


@job
def sla_miss_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Train a classifier for first-response SLA misses, and score the latest four weeks."""
    desk = HelpDesk(spark, data_dir)
    examples = build_sla_miss_examples(
        default.load_facts(desk, targets, fields.tag_set()), desk.calendar, targets
    )
    return train_and_test(
        examples, Warehouse(spark, output_dir), "sla_miss"
    ).withColumnRenamed("label", "missed")


@job
def dissatisfaction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Train a dissatisfaction classifier on ratings, and score the latest four weeks, including unrated conversations."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.get_dated_team_conversations(
        desk, fields.rating(), fields.is_priority(), fields.tag_set()
    )
    examples = build_dissatisfaction_examples(
        conversations,
        current.events(desk.events, "part_group", fields.sender()),
        targets,
    )
    scores = train_and_test(examples, Warehouse(spark, output_dir), "dissatisfaction")
    return scores.withColumnRenamed("label", "unhappy")
