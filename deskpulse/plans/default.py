"""The default reporting model.

Conversations are deduplicated by id, and all rows with a null id collapse into one conversation.
The first response time (FRT) runs from the customer's first message to the first message of any human agent. It is
negative if the agent wrote first; the marts count such a conversation as replied to, but ignore its FRT.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import ColumnLike, as_column, is_true, named
from deskpulse.functions.ratios import rounded_percent, rounded_ratio, tenths_of_minutes
from deskpulse.operators import series
from deskpulse.operators.joins import flag_team, filter_to_team, with_agent
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.quantiles import summarize
from deskpulse.operators.versions import latest
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

COUNT_COLUMNS = ("conversations", "rated", "positive", "replied", "within_sla")


def raw_tags() -> Column:
    """Return the unparsed tags column, exposed to analysts in the staged conversations but unused by the marts."""
    return col("tags").alias("tags_raw")


def staged_columns(*extra_cols: ColumnLike) -> list[ColumnLike]:
    """Return the columns to select from a conversation version for staging."""
    return [
        "created_at",
        fields.assignee_id(),
        fields.rounded_rating(),
        *extra_cols,
        "priority",
        "state",
    ]


def stage_conversations(raw: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Return one typed row per conversation id from its latest version, including any `extra_cols`."""
    return latest(
        raw, [col("id").alias("conversation_id")], staged_columns(*extra_cols)
    )


def filter_human_messages(raw: DataFrame) -> DataFrame:
    """Filter raw events to messages with a parseable, non-bot author, with `event_id` and `author_type` columns."""
    messages = with_parsed(
        raw.filter(fields.is_event_type(fields.MESSAGE)), fields.author_type()
    )
    return messages.filter(col("author_type") != fields.BOT).withColumnRenamed(
        "id", "event_id"
    )


def stage_messages(raw: DataFrame) -> DataFrame:
    """Return one row per human message.

    Bot messages and other event types are filtered out before deduplication, so a message is retained even if a
    later version changes it to one of those.
    """
    return latest(
        filter_human_messages(raw),
        ["event_id"],
        ["conversation_id", "created_at", "author_type"],
    )


def first_message_aggregates(time_col: ColumnLike = "created_at") -> dict[str, Column]:
    """Return aggregate expressions for the earliest customer and agent `time_col` in staged messages."""
    return {
        name: F.min(when(col("author_type") == author_type, as_column(time_col)))
        for name, author_type in (
            ("first_user_at", fields.CUSTOMER),
            ("first_admin_at", fields.AGENT),
        )
    }


def find_first_messages(messages: DataFrame) -> DataFrame:
    """Return the first customer and first agent message times for each conversation."""
    return (
        messages.filter(col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(*named(first_message_aggregates()))
    )


def derive_facts(
    conversations: DataFrame, roster: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Add response time, flags and calendar columns to staged conversations that include first message times."""
    response_time = times.whole_seconds_between("first_user_at", "first_admin_at")
    with_frt = flag_team(conversations, roster).withColumn("frt_seconds", response_time)
    return with_frt.select(
        *conversations.columns,
        "frt_seconds",
        (tenths_of_minutes("frt_seconds") / 10).alias("frt_minutes"),
        col("first_admin_at").isNotNull().alias("has_reply"),
        is_true(col("frt_seconds") <= targets.sla_seconds).alias("sla_met"),
        (col("csat_rating") >= targets.positive_rating).alias("csat_positive"),
        "is_support",
        times.week_start(),
        times.weekday_from_sunday(),
        times.hour_of_day(),
    )


def build_facts(
    conversations: DataFrame,
    first_message_times: DataFrame,
    roster: DataFrame,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Build one fact row per staged conversation. The join key is unique on both sides, so there is no skew."""
    return derive_facts(
        conversations.join(first_message_times, "conversation_id", "left"),
        roster,
        targets,
    )


def load_facts(
    desk: HelpDesk, targets: Targets = DEFAULTS, *extra_cols: ColumnLike
) -> DataFrame:
    """Build facts for all conversations directly from the raw tables."""
    first_message_times = find_first_messages(stage_messages(desk.events))
    return build_facts(
        stage_conversations(desk.conversations, *extra_cols),
        first_message_times,
        desk.roster,
        targets,
    )


def get_dated_team_facts(facts: DataFrame) -> DataFrame:
    """Return the team's facts with a non-null `week_start`, copying `assignee_id` to `agent_id`."""
    dated = facts.filter(col("is_support") & col("week_start").isNotNull())
    return dated.withColumn("agent_id", col("assignee_id"))


def positive_response_seconds() -> Column:
    """Return the first response time if it is positive, otherwise null."""
    return when(col("frt_seconds") > 0, col("frt_seconds"))


def counts() -> dict[str, Column]:
    """Return aggregate expressions over facts for `COUNT_COLUMNS`, from which every rate is derived."""
    return {
        "conversations": count("*"),
        "rated": count("csat_rating"),
        "positive": count_if("csat_positive"),
        "replied": count_if("has_reply"),
        "within_sla": count_if(col("sla_met") & (col("frt_seconds") > 0)),
    }


def _summarize_facts(
    facts: DataFrame, keys: Sequence[str], **extra_totals: Column
) -> DataFrame:
    totals = counts() | {"rating_sum": F.sum("csat_rating")} | extra_totals
    return summarize(
        facts, keys, totals, tenths_of_minutes(positive_response_seconds())
    ).withColumns(
        {
            "avg_rating": rounded_ratio("rating_sum", "rated", 2),
            "positive_pct": rounded_percent("positive", "rated"),
            "median_frt_min": F.round("median") / 10,
            "sla_pct": rounded_percent("within_sla", "replied"),
        }
    )


def _compute_kpis(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    volume_cols = ["conversations", "priority_conversations", "rated"]
    summary = _summarize_facts(
        facts, keys, priority_conversations=count_if(fields.is_priority())
    )
    return summary.select(
        *keys, *volume_cols, "avg_rating", "positive_pct", "median_frt_min", "sla_pct"
    )


def team_weeks(facts: DataFrame) -> DataFrame:
    """Compute the team's volume, satisfaction and response KPIs per creation week."""
    return _compute_kpis(facts.filter("is_support"), ["week_start"]).select(
        "*", series.row_number_newest_first()
    )


def agent_weeks(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute KPIs per week and final assignee name. Agents with the same name are grouped together."""
    kpis = _compute_kpis(with_agent(facts, roster), ["week_start", "agent_name"])
    return kpis.select(
        "*", series.row_number_newest_first(desc("conversations"), "agent_name")
    )


def count_by_weekday_hour(conversations: DataFrame, roster: DataFrame) -> DataFrame:
    """Count team conversations per UTC weekday and hour across all weeks, from staged conversations or facts."""
    grouped = filter_to_team(conversations, roster).groupBy(
        times.weekday_from_sunday(), times.hour_of_day()
    )
    return grouped.agg(count("*").alias("conversations"))


def build_overall_summary(facts: DataFrame) -> DataFrame:
    """Return a single row of overall KPIs, even if `facts` is empty."""
    is_team = col("is_support")
    # Null out other teams' measures instead of dropping their rows, so they can be counted in the same pass.
    measures = [
        "week_start",
        "csat_rating",
        "csat_positive",
        "has_reply",
        "sla_met",
        "frt_seconds",
    ]
    masked = facts.select(
        "is_support", *(when(is_team, col(name)).alias(name) for name in measures)
    )
    summary = _summarize_facts(
        masked,
        [],
        team_conversations=count_if(is_team),
        timed=count(positive_response_seconds()),
        tenths=F.sum(tenths_of_minutes(positive_response_seconds())),
    )
    return summary.select(
        col("conversations").alias("all_conversations"),
        "team_conversations",
        masked.select("week_start")
        .distinct()
        .agg(count("week_start"))
        .scalar()
        .alias("weeks"),
        "replied",
        "rated",
        rounded_percent("replied", "team_conversations").alias("reply_pct"),
        rounded_percent("rated", "team_conversations").alias("rating_pct"),
        "sla_pct",
        "positive_pct",
        "median_frt_min",
        rounded_ratio("tenths", col("timed") * 10, 1).alias("mean_frt_min"),
        "avg_rating",
    )


@job
def staged_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated conversations, with the assignee and rating parsed from JSON."""
    return stage_conversations(HelpDesk(spark, data_dir).conversations, raw_tags())


@job
def staged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated human messages, excluding system events and bots."""
    return stage_messages(HelpDesk(spark, data_dir).events)


@job
def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first customer and agent message times for every conversation with a human message."""
    return find_first_messages(staged_messages(spark, data_dir))


@job
def conversation_facts(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the central fact table: one row per conversation with response time, SLA status, rating and team flag."""
    return load_facts(HelpDesk(spark, data_dir), targets)


@job
def overall_summary(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Return a single row of KPIs for the whole period."""
    return build_overall_summary(conversation_facts(spark, data_dir, targets))
