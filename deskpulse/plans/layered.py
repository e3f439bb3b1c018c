"""The layered reporting model.

Reloaded rows are not deduplicated. The response time is measured from conversation creation, and zero or
negative values are included. Inputs are parsed leniently: an assignee may be a bare integer, and author types
are matched case-insensitively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower

from deskpulse.catalog import job
from deskpulse.functions import fields, labels, times
from deskpulse.functions.ratios import rounded_percent, rounded_ratio, tenths_of_minutes
from deskpulse.operators import series
from deskpulse.operators.joins import join_lookup, filter_to_team, with_agent
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.quantiles import summarize
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets


def stage_conversations(raw: DataFrame) -> DataFrame:
    """Return all conversation rows with a non-null id, typed and with calendar columns."""
    return with_parsed(
        raw.filter(col("id").isNotNull()), fields.assignee_id(accept_bare=True)
    ).select(
        col("id").alias("conversation_id"),
        "created_at",
        "updated_at",
        "waiting_since",
        "state",
        col("open").alias("is_open"),
        "priority",
        col("read").alias("is_read"),
        fields.rounded_rating(),
        fields.remark().alias("csat_remark"),
        "assignee_id",
        times.week_start(),
        times.iso_weekday(),
        times.hour_of_day(),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Return all event rows with a non-null id and conversation id, adding the author's id and lower-case type."""
    return raw.filter(
        col("id").isNotNull() & col("conversation_id").isNotNull()
    ).select(
        col("id").alias("event_id"),
        "conversation_id",
        "part_group",
        "created_at",
        "assigned_to",
        fields.author_id(),
        coalesce(lower(fields.author_type()), lit("unknown")).alias("author_type"),
    )


def build_metrics(
    conversations: DataFrame,
    events: DataFrame,
    roster: DataFrame,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Add the agent and the first human reply to staged conversations, preserving the row count."""
    replies = (
        events.filter(
            fields.is_event_type(fields.MESSAGE) & (col("author_type") == fields.AGENT)
        )
        .groupBy("conversation_id")
        .agg(
            F.min("created_at").alias("first_response_at"), count("*").alias("replies")
        )
    )
    with_frt = join_lookup(
        with_agent(conversations, roster, "left"), replies, "conversation_id"
    ).withColumn(
        "first_response_seconds",
        times.whole_seconds_between("created_at", "first_response_at"),
    )
    return with_frt.select(
        "conversation_id",
        "created_at",
        "updated_at",
        "state",
        "is_open",
        "priority",
        "week_start",
        "day_of_week_iso",
        "hour_of_day",
        "csat_rating",
        "csat_remark",
        col("csat_rating").isNotNull().alias("has_csat"),
        "assignee_id",
        "agent_name",
        col("agent_id").isNotNull().alias("is_support_team_conversation"),
        "first_response_at",
        "first_response_seconds",
        (tenths_of_minutes("first_response_seconds") / 10).alias(
            "first_response_minutes"
        ),
        (col("first_response_seconds") <= targets.sla_seconds).alias("sla_met"),
        col("replies").isNotNull().alias("has_admin_reply"),
    )


def load_metrics(desk: HelpDesk, targets: Targets = DEFAULTS) -> DataFrame:
    """Build metrics for all conversation rows directly from the raw tables."""
    conversations = stage_conversations(desk.conversations)
    events = stage_events(desk.events)
    return build_metrics(conversations, events, desk.roster, targets)


def get_first_responses(metrics: DataFrame) -> DataFrame:
    """Return the first response times of rows that have an agent reply."""
    return metrics.filter("has_admin_reply").select(
        "conversation_id",
        "first_response_at",
        col("created_at").alias("conversation_created_at"),
        "first_response_seconds",
        "first_response_minutes",
        "sla_met",
    )


def _compute_kpis(
    metrics: DataFrame, keys: Sequence[str], **extra_counts: Column
) -> DataFrame:
    frt_tenths = tenths_of_minutes("first_response_seconds")
    volumes = {
        "total_conversations": count("*"),
        "closed_conversations": count_if(col("state") == "closed"),
        **extra_counts,
        "rated_conversations": count("csat_rating"),
    }
    totals = volumes | {
        "rating_sum": F.sum("csat_rating"),
        "replied": count_if("has_admin_reply"),
        "conversations_sla_met": count_if("sla_met"),
        "timed": count("first_response_seconds"),
        "tenths": F.sum(frt_tenths),
    }
    return summarize(
        metrics.filter("is_support_team_conversation"), keys, totals, frt_tenths
    ).select(
        *keys,
        *volumes,
        rounded_ratio("rating_sum", "rated_conversations", 2).alias("avg_csat"),
        rounded_percent("rated_conversations", "total_conversations").alias(
            "csat_response_rate_pct"
        ),
        "conversations_sla_met",
        rounded_percent("conversations_sla_met", "replied").alias("pct_sla_met"),
        (F.round("median") / 10).alias("median_first_response_min"),
        rounded_ratio("tenths", col("timed") * 10, 1).alias("avg_first_response_min"),
    )


def team_weeks(metrics: DataFrame) -> DataFrame:
    """Compute the team's closure, rating and response time KPIs per creation week."""
    kpis = _compute_kpis(
        metrics, ["week_start"], open_conversations=count_if("is_open")
    )
    return kpis.select("*", series.row_number_newest_first())


def agent_weeks(metrics: DataFrame) -> DataFrame:
    """Compute KPIs per week and assignee. Agents with the same name get separate rows."""
    kpis = _compute_kpis(metrics, ["week_start", "assignee_id", "agent_name"])
    return kpis.select("*", series.row_number_newest_first("agent_name", "assignee_id"))


def build_weekly_heatmap(conversations: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the team's rows per week, UTC weekday and hour, from staged conversations or metrics."""
    counts = (
        filter_to_team(conversations, roster)
        .groupBy("week_start", "day_of_week_iso", "hour_of_day")
        .count()
    )
    return counts.select(
        "week_start",
        "day_of_week_iso",
        labels.day_label(col("day_of_week_iso") - 1),
        "hour_of_day",
        col("count").alias("conversation_count"),
    )


@job
def layered_staged_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every loaded conversation row with its rating, remark, assignee and calendar columns."""
    return stage_conversations(HelpDesk(spark, data_dir).conversations)


@job
def layered_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full event log with each author's id and normalized type."""
    return stage_events(HelpDesk(spark, data_dir).events)


@job
def layered_first_responses(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute the time from creation to the first human reply for every answered conversation row."""
    return get_first_responses(load_metrics(HelpDesk(spark, data_dir), targets))
