"""Repeat contacts and recurring customer issues.

Conversations can be heavily skewed by customer, so this module avoids self-joins on the customer key. Instead,
conversations are bucketed into periods the length of the follow-up window: those in the same period are always
within the window, and any other match must be in an adjacent period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import ColumnLike
from deskpulse.functions.ratios import percent
from deskpulse.operators import ordered
from deskpulse.operators.components import connected_components, renamed
from deskpulse.operators.joins import flag_team, join_lookup
from deskpulse.operators.spans import sessionize_spans
from deskpulse.plans import current
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk

FOLLOW_UP_SECONDS = times.WEEK

_CUSTOMER_TAG_KEYS = ["customer_id", "tag"]

# Tag names are never empty, so the empty string is safe to use as a wildcard.
_ANY_TAG = ""


def find_customers(messages: DataFrame) -> DataFrame:
    """Return each conversation's `customer_id`: the first non-null author among its customer messages."""
    customer_messages = messages.filter(
        fields.sent_by(fields.CUSTOMER) & col("author_id").isNotNull()
    )
    first_author = min_by("author_id", struct(*current.EVENT_ORDER))
    return customer_messages.groupBy("conversation_id").agg(
        first_author.alias("customer_id")
    )


def _explode_contact_tags(
    contacts: DataFrame, tags: ColumnLike, period_seconds: int
) -> DataFrame:
    """Return one row per contact and `tag`, with the creation time bucketed into a `period`."""
    return contacts.select(
        "*",
        explode(tags).alias("tag"),
        times.period_number("created_at", period_seconds).alias("period"),
    )


def _add_contact_sequence_flags(contacts: DataFrame, within_seconds: int) -> DataFrame:
    """Flag contacts within the window of the customer's next contact (`near_next`) or any other (`near_any`).

    Among the team's contacts, `opens_week` marks each customer's first contact of the week.
    """
    week = struct("week_start")
    sequenced = ordered.scan(
        contacts,
        ["customer_id"],
        ["created_at", "conversation_id"],
        previous_at=ordered.previous("created_at"),
        next_at=ordered.lead_value("created_at"),
        last_team_week=ordered.max_before(when(col("is_support"), week)),
    )
    near_previous = col("created_at") <= col("previous_at") + times.seconds(
        within_seconds
    )
    near_next = col("next_at") <= col("created_at") + times.seconds(within_seconds)
    return sequenced.select(
        *contacts.columns,
        near_next.alias("near_next"),
        (near_previous | near_next).alias("near_any"),
        (
            col("customer_id").isNotNull() & ~week.eqNullSafe(col("last_team_week"))
        ).alias("opens_week"),
    )


def _find_contacts_with_follow_up(
    contacts: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the team's contacts that have a follow-up, with `on_same_tag` set if any follow-up shares a tag.

    A contact with no other contact within the window cannot have or be a follow-up, so its tags are not compared.
    """
    contact_tags = _explode_contact_tags(
        contacts.filter("near_any"), array_append("tag_names", _ANY_TAG), within_seconds
    )

    def has_follow_up(time_col: str) -> Column:
        return (col("last_at") > col(time_col)) | (
            col("next_at") <= col(time_col) + times.seconds(within_seconds)
        )

    periods = (
        contact_tags.groupBy(*_CUSTOMER_TAG_KEYS, "period")
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        .withColumn(
            "next_at",
            lead("first_at").over(
                Window.partitionBy(*_CUSTOMER_TAG_KEYS).orderBy("period")
            ),
        )
        .filter(has_follow_up("first_at"))
    )
    return (
        join_lookup(
            contact_tags.filter(col("is_support") & col("near_next")),
            periods,
            *_CUSTOMER_TAG_KEYS,
            "period",
            how="inner",
        )
        .filter(has_follow_up("created_at"))
        .groupBy("conversation_id", "week_start")
        .agg(bool_or(col("tag") != _ANY_TAG).alias("on_same_tag"))
    )


def count_repeat_contacts(
    conversations: DataFrame,
    customers: DataFrame,
    roster: DataFrame,
    within_seconds: int = FOLLOW_UP_SECONDS,
) -> DataFrame:
    """Count the team's weekly conversations followed by another from the same customer within the window."""
    joined = (
        flag_team(conversations, roster)
        .drop("assignee_id")
        .join(customers, "conversation_id")
    )
    contacts = materialize(
        _add_contact_sequence_flags(joined, within_seconds).filter(
            col("is_support") | col("near_any")
        )
    )
    weekly_counts = (
        contacts.filter("is_support")
        .unionByName(
            _find_contacts_with_follow_up(contacts, within_seconds),
            allowMissingColumns=True,
        )
        .groupBy("week_start")
        .agg(
            count_if("is_support").alias("conversations"),
            count_if("opens_week").alias("customers"),
            count("on_same_tag").alias("followed"),
            count_if("on_same_tag").alias("followed_same_tag"),
        )
    )
    return weekly_counts.withColumn("repeat_pct", percent("followed", "conversations"))


def _build_contact_chains(contacts: DataFrame, within_seconds: int) -> DataFrame:
    """Return the `chains` that each linked conversation belongs to, at most one per tag.

    A chain is a session of two or more conversations with the same customer and tag, with gaps of at most
    `within_seconds`. Its id is its minimum conversation id.
    """
    contact_tags = _explode_contact_tags(
        contacts.dropna(subset=["customer_id", "created_at"]),
        "tag_names",
        within_seconds,
    )
    periods = contact_tags.groupBy(*_CUSTOMER_TAG_KEYS, "period").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.min("conversation_id").alias("first_id"),
        count("*").alias("size"),
    )
    chain_window = Window.partitionBy(*_CUSTOMER_TAG_KEYS, "run")
    chained_periods = (
        sessionize_spans(
            periods, _CUSTOMER_TAG_KEYS, within_seconds, bridge_exact_gap=True
        )
        .withColumns(
            {
                "chain": F.min("first_id").over(chain_window),
                "chain_size": F.sum("size").over(chain_window),
            }
        )
        .filter(col("chain_size") > 1)
    )
    members = join_lookup(
        contact_tags, chained_periods, *_CUSTOMER_TAG_KEYS, "period", how="inner"
    )
    return members.groupBy("conversation_id", "created_at").agg(
        collect_set("chain").alias("chains")
    )


def group_issues(
    conversations: DataFrame,
    customers: DataFrame,
    within_seconds: int = FOLLOW_UP_SECONDS,
) -> DataFrame:
    """Assign each conversation to an issue: a connected component linked by customer, tag and time."""
    contacts = materialize(conversations.join(customers, "conversation_id", "left"))
    linked = materialize(_build_contact_chains(contacts, within_seconds)).withColumn(
        "group", array_min("chains")
    )
    # Only conversations in multiple chains create edges between chains, so the remaining graph is small.
    edges = linked.select(
        col("group").alias("source"), explode("chains").alias("target")
    )
    members = materialize(
        renamed(linked.drop("chains"), "group", connected_components(edges))
    )
    issues = members.groupBy("group").agg(
        F.min("conversation_id").alias("first_id"),
        count("*").alias("size"),
        F.min("created_at").alias("first_at"),
    )
    conversation_issues = join_lookup(members.drop("created_at"), issues, "group")
    return contacts.join(conversation_issues, "conversation_id", "left").select(
        "conversation_id",
        coalesce("first_id", "conversation_id").alias("issue_id"),
        coalesce("size", lit(1)).alias("issue_size"),
        coalesce("first_at", "created_at").alias("issue_started_at"),
    )


def _load_customers(desk: HelpDesk) -> DataFrame:
    is_customer = fields.author_type() == fields.CUSTOMER
    return find_customers(
        current.messages(desk.events, fields.author_id(), keep=is_customer)
    )


@job
def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers open another conversation within a week, a sign of unresolved issues."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.get_dated_conversations(
        desk.conversations, fields.assignee_id(), fields.tag_set()
    )
    return count_repeat_contacts(conversations, _load_customers(desk), desk.roster)


@job
def recurring_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's related conversations so that a recurring problem is reported as a single issue."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.conversations(
        desk.conversations, "created_at", fields.tag_set()
    )
    return group_issues(conversations, _load_customers(desk))
