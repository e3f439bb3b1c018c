"""Reconciliation checks: across reporting models, export against source, and roster against actual activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.functions.columns import named, coalesce_zero
from deskpulse.operators.joins import join_lookup
from deskpulse.operators.versions import load_order
from deskpulse.plans import current, dashboard, default, layered
from deskpulse.sources import exports
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets


def _compute_weekly_counts(
    model: str, team_facts: DataFrame, has_reply_col: str, within_sla: Column
) -> DataFrame:
    counts = {
        "conversations": count("*"),
        "rated": count("csat_rating"),
        "replied": count_if(has_reply_col),
        "within_sla": count_if(within_sla),
    }
    weekly_counts = (
        team_facts.filter(col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(*named(counts))
    )
    return weekly_counts.unpivot(
        "week_start", list(counts), "metric", "value"
    ).withColumn("model", lit(model))


def compare_models(
    default_facts: DataFrame, layered_metrics: DataFrame, dashboard_facts: DataFrame
) -> DataFrame:
    """Return the team's weekly counts under the three reporting models, with their spread (max minus min)."""
    sla_met = col("sla_met")
    models = {
        "default_value": (
            default_facts.filter("is_support"),
            "has_reply",
            sla_met & (col("frt_seconds") > 0),
        ),
        "layered_value": (
            layered_metrics.filter("is_support_team_conversation"),
            "has_admin_reply",
            sla_met,
        ),
        "dashboard_value": (dashboard_facts.filter("is_support"), "has_reply", sla_met),
    }
    default_df, layered_df, dashboard_df = (
        _compute_weekly_counts(model, *args) for model, args in models.items()
    )
    values = {
        model: coalesce_zero(F.sum(when(col("model") == model, col("value"))))
        for model in models
    }
    comparison = (
        default_df.union(layered_df)
        .union(dashboard_df)
        .groupBy("week_start", "metric")
        .agg(*named(values))
    )
    return comparison.withColumn("spread", greatest(*models) - least(*models))


def reconcile_export(export_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Classify each conversation in the accepted export records as `current`, `outdated` or `unknown`."""
    content = struct("created_at", "priority", fields.assignee_id(), fields.rating())
    latest_raw = raw_df.groupBy(col("id").alias("conversation_id")).agg(
        count("*").alias("raw_rows"), max_by(content, load_order()).alias("latest")
    )
    records = export_df.select("conversation_id", content.alias("content")).filter(
        col("conversation_id").isNotNull()
    )
    status = (
        when(F.max("raw_rows").isNull(), "unknown")
        .when(bool_or(col("content") == col("latest")), "current")
        .otherwise("outdated")
    )
    return (
        join_lookup(records, latest_raw, "conversation_id")
        .groupBy("conversation_id")
        .agg(
            count("*").alias("export_records"),
            coalesce_zero(F.max("raw_rows")).alias("raw_rows"),
            status.alias("status"),
        )
    )


def reconcile_roster(
    roster: DataFrame, conversations: DataFrame, messages: DataFrame
) -> DataFrame:
    """Classify every roster member, assignee and agent message author by roster membership and activity."""
    members = roster.select(
        col("agent_id").cast("string").alias("party_id"), "agent_name"
    )
    by_assignee = conversations.groupBy(
        col("assignee_id").cast("string").alias("party_id")
    )
    by_author = messages.filter(fields.sent_by(fields.AGENT)).groupBy(
        col("author_id").alias("party_id")
    )
    in_roster = col("agent_name").isNotNull()
    has_messages = col("messages") > 0
    status = (
        when(in_roster & has_messages, "active_member")
        .when(in_roster, "silent_member")
        .when(has_messages | col("is_human"), "unlisted_agent")
        .otherwise("inbox_or_bot")
    )
    is_human = bool_or(col("assignee_type") == fields.AGENT)
    assignee_stats = by_assignee.agg(
        count("*").alias("conversations"), is_human.alias("is_human")
    )
    author_stats = by_author.agg(
        count("*").alias("messages"), F.max("created_at").alias("last_message_at")
    )
    parties = members.join(assignee_stats, "party_id", "full").join(
        author_stats, "party_id", "full"
    )
    return (
        parties.dropna(subset=["party_id"])
        .fillna(0)
        .withColumn("status", status)
        .drop("is_human")
    )


@job
def definition_reconciliation(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compare weekly counts across the default, layered and dashboard definitions."""
    desk = HelpDesk(spark, data_dir)
    return compare_models(
        default.load_facts(desk, targets),
        layered.load_metrics(desk, targets),
        dashboard.load_facts(desk, targets),
    )


@job
def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV export with the raw table to find unknown or outdated conversations."""
    desk = HelpDesk(spark, data_dir)
    return reconcile_export(
        exports.accepted(exports.load(desk, exports.CONVERSATIONS)), desk.conversations
    )


@job
def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster with actual activity, since team metrics exclude the work of unlisted agents."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.conversations(
        desk.conversations, fields.assignee_id(), fields.assignee_type()
    )
    return reconcile_roster(
        desk.roster, conversations, current.messages(desk.events, fields.author_id())
    )
