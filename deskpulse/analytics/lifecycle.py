"""Conversation lifecycle metrics beyond the first reply: wait times, closures, reopenings and backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import is_true, coalesce_zero
from deskpulse.functions.fields import AGENT, CLOSE, CUSTOMER, MESSAGE
from deskpulse.operators import ordered, series
from deskpulse.operators.joins import flag_team, join_lookup
from deskpulse.operators.quantiles import summarize
from deskpulse.plans import current
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk

BACKLOG_AGE_THRESHOLD_DAYS = 7


def build_wait_intervals(messages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive customer messages, with the agent reply that ended it, if any."""
    is_reply = fields.sent_by(AGENT)
    # Consecutive customer messages and their reply share the same count of preceding agent messages.
    numbered = current.scan_in_event_order(
        messages.filter(fields.sent_by(CUSTOMER, AGENT)),
        exchange=ordered.sum_before(is_reply.cast("int")),
    )
    exchanges = numbered.groupBy("conversation_id", "exchange").agg(
        F.min(struct(*current.EVENT_ORDER)).alias("first"),
        count_if(~is_reply).alias("customer_messages"),
        F.max(when(is_reply, col("created_at"))).alias("answered_at"),
        F.max(when(is_reply, col("author_id"))).alias("responder_id"),
    )
    outcome_cols = ["customer_messages", "answered_at", "responder_id"]
    waits = exchanges.filter(col("customer_messages") > 0).select(
        "conversation_id", "first.*", *outcome_cols
    )
    return current.scan_in_event_order(waits, earlier=ordered.row_index()).select(
        "event_id",
        "conversation_id",
        (col("earlier") + 1).alias("wait_no"),
        col("created_at").alias("started_at"),
        *outcome_cols,
        times.seconds_between("created_at", "answered_at").alias("wait_seconds"),
    )


def get_state_events(raw_events: DataFrame) -> DataFrame:
    """Return the current events that determine whether a conversation is open: closures and customer messages."""
    # Encode event type and author as one flag (null for other senders) to reduce the data sorted and shuffled.
    is_close = when(fields.is_event_type(CLOSE), True).when(
        fields.sent_by(CUSTOMER), False
    )
    flagged = raw_events.select("*", fields.sender()).withColumn("is_close", is_close)
    return current.events(
        flagged, "is_close", keep=fields.is_event_type(CLOSE, MESSAGE)
    ).dropna(subset=["is_close"])


def _filter_events_by_conversation(
    conversations: DataFrame, events: DataFrame
) -> DataFrame:
    """Filter events to the given conversations to avoid materializing and sorting unrelated rows."""
    return join_lookup(
        events,
        conversations.select("conversation_id"),
        "conversation_id",
        how="left_semi",
    )


def _build_state_timeline(conversations: DataFrame, events: DataFrame) -> DataFrame:
    """Return each conversation's creation and subsequent state events, with `opened_at` and the previous state.

    The creation is added as a synthetic event. Its event id is null, so it sorts first when timestamps tie.
    """
    creations = conversations.select(
        "conversation_id", "created_at", "agent_id", lit(False).alias("is_close")
    )
    all_events = events.unionByName(creations, allowMissingColumns=True)
    all_events = all_events.withColumn("is_creation", col("event_id").isNull())
    creation_time = when(col("is_creation"), col("created_at"))
    timeline = current.scan_in_event_order(
        all_events,
        opened_at=ordered.min_before(creation_time),
        was_closed=ordered.previous("is_close"),
    )
    return timeline.withColumn(
        "opened_at", coalesce(creation_time, "opened_at")
    ).dropna(subset=["opened_at"])


def compute_workload_with_reopenings(
    conversations: DataFrame, events: DataFrame
) -> DataFrame:
    """Count weekly new conversations and reopenings. A reopening is a customer message directly after a closure."""
    reopenings = (
        current.scan_in_event_order(
            _filter_events_by_conversation(conversations, events),
            was_closed=ordered.previous("is_close"),
        )
        .filter(col("was_closed") & ~col("is_close"))
        .groupBy("conversation_id", times.week_start())
        .count()
    )
    creations = conversations.select(
        "conversation_id", col("week_start").alias("creation_week")
    )
    reopened_counts = (
        reopenings.join(creations, "conversation_id")
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("reopenings"),
            count("*").alias("reopened"),
            count_if(col("week_start") != col("creation_week")).alias("carried_in"),
        )
    )
    created_counts = conversations.groupBy("week_start").agg(
        count("*").alias("created")
    )
    weekly_counts = created_counts.join(reopened_counts, "week_start", "full").fillna(0)
    return weekly_counts.withColumn("workload", col("created") + col("carried_in"))


def _get_closures_and_last_message(events: DataFrame) -> DataFrame:
    """Return each conversation's closures and its last customer message.

    Closures are deduplicated by timestamp, so the event type can serve as the `event_id`.
    """
    closed_at = when(col("is_close"), col("created_at"))
    event_type = when(col("is_close"), CLOSE).otherwise(MESSAGE)
    return (
        events.groupBy("conversation_id", "is_close", closed_at)
        .agg(F.max("created_at").alias("created_at"))
        .select(
            "conversation_id", "created_at", "is_close", event_type.alias("event_id")
        )
    )


def compute_time_to_close(conversations: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize time to first closure and how many conversations stayed closed, by creation week and agent."""
    creations = materialize(
        conversations.select("conversation_id", "created_at", "agent_id")
    )
    # Grouping only by the scan's partition key lets Spark reuse the existing sort order for the aggregation.
    resolutions = (
        _build_state_timeline(
            creations,
            _get_closures_and_last_message(
                _filter_events_by_conversation(creations, events)
            ),
        )
        .groupBy("conversation_id")
        .agg(
            F.max(when(col("is_creation"), struct("opened_at", "agent_id"))).alias(
                "creation"
            ),
            F.min(when(col("is_close"), col("created_at"))).alias("closed_at"),
            F.max(when(~col("is_close"), col("created_at"))).alias("last_asked_at"),
        )
        .select(
            "creation.*",
            "closed_at",
            "last_asked_at",
            times.week_start("creation.opened_at"),
        )
    )
    agg_exprs = {
        "conversations": count("*"),
        "resolved": count("closed_at"),
        "stayed_closed": count_if(col("last_asked_at") <= col("closed_at")),
    }
    minutes_to_close = times.seconds_between("opened_at", "closed_at") / times.MINUTE
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return summarize(
        resolutions,
        ["week_start", "agent_id"],
        agg_exprs,
        minutes_to_close,
        quantiles,
        fine_grained=True,
    )


def compute_daily_backlog(conversations: DataFrame, events: DataFrame) -> DataFrame:
    """Count open conversations at the end of each day, from the first creation date to the last.

    The backlog is a running sum of daily deltas: +1 per opening and -1 per closure. The cost is independent of
    how long conversations stay open.
    """
    is_creation = col("is_creation")
    event_date = times.to_date("created_at")
    delta = when(is_creation, 1).otherwise(
        col("was_closed").cast("int") - col("is_close").cast("int")
    )
    # A delta applies to the aged backlog on its event date or once the age threshold is exceeded, whichever is later.
    aged_from = greatest(
        event_date, date_add(times.to_date("opened_at"), BACKLOG_AGE_THRESHOLD_DAYS + 1)
    )
    delta_rows = stack(
        lit(2),
        event_date,
        is_creation,
        delta,
        lit(0),
        aged_from,
        lit(False),
        lit(0),
        delta,
    )
    daily_deltas = (
        _build_state_timeline(
            conversations, _filter_events_by_conversation(conversations, events)
        )
        .select(delta_rows.alias("date", "is_creation", "step", "old_step"))
        .groupBy("date")
        .agg(
            count_if(is_creation).alias("created"),
            F.sum("step").alias("step"),
            F.sum("old_step").alias("old_step"),
        )
    )

    date_window = Window.orderBy("date")
    last_creation_date = series.largest(when(col("created") > 0, col("date")))
    running_totals = daily_deltas.withColumns(
        {
            "open_at_end": F.sum("step").over(date_window),
            "open_over_week": F.sum("old_step").over(date_window),
            "holds_until": least(
                date_sub(lead("date").over(date_window), 1), last_creation_date
            ),
        }
    )
    daily_backlog = running_totals.filter(col("date") <= col("holds_until")).withColumn(
        "report_date", explode(sequence("date", "holds_until"))
    )
    created_count = coalesce_zero(
        when(col("report_date") == col("date"), col("created"))
    )
    return daily_backlog.select(
        "report_date", created_count.alias("created"), "open_at_end", "open_over_week"
    )


def build_waiting_queues(raw_conversations: DataFrame, roster: DataFrame) -> DataFrame:
    """Return conversations with a waiting customer as of the latest load, with their queue positions."""
    is_waiting = col("state").isin("open", "snoozed") & col("waiting_since").isNotNull()
    snoozed_until = when(col("state") == "snoozed", col("snoozed_until")).alias(
        "snoozed_until"
    )
    waiting = current.conversations(
        raw_conversations,
        fields.assignee_id(),
        fields.is_priority(),
        "waiting_since",
        snoozed_until,
        keep=is_waiting,
    )
    queue_order = [~col("is_priority"), "waiting_since", "conversation_id"]
    ranked = ordered.scan(
        waiting, ["assignee_id"], queue_order, ahead=ordered.row_index()
    )
    snapshot = ranked.withColumn(
        "now", raw_conversations.agg(F.max("_sdc_batched_at")).scalar()
    )
    return flag_team(snapshot, roster).select(
        "conversation_id",
        "assignee_id",
        "is_support",
        "is_priority",
        times.whole_seconds_between("waiting_since", "now").alias("waiting_seconds"),
        is_true(col("snoozed_until") <= col("now")).alias("snooze_expired"),
        (col("ahead") + 1).alias("queue_position"),
    )


@job
def reply_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer wait for an agent reply, not just the first in each conversation."""
    return build_wait_intervals(
        current.messages(HelpDesk(spark, data_dir).events, fields.author_id())
    )


@job
def reopened_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's weekly workload, also counting conversations in the week they are reopened."""
    desk = HelpDesk(spark, data_dir)
    return compute_workload_with_reopenings(
        current.get_dated_team_conversations(desk), get_state_events(desk.events)
    )


@job
def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's time to close and the number of conversations that stay closed."""
    desk = HelpDesk(spark, data_dir)
    return compute_time_to_close(
        current.get_dated_team_conversations(desk), get_state_events(desk.events)
    )


@job
def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team's open conversations at the end of each day, and how many are over a week old."""
    desk = HelpDesk(spark, data_dir)
    return compute_daily_backlog(
        current.get_dated_team_conversations(desk), get_state_events(desk.events)
    )


@job
def waiting_queue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List waiting conversations with wait time, assignee and queue position, ranking priority ones first."""
    desk = HelpDesk(spark, data_dir)
    return build_waiting_queues(desk.conversations, desk.roster)
