"""Time in status per conversation: waiting on agents, waiting on the customer, snoozed or closed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import is_true, named, coalesce_zero
from deskpulse.operators import ordered
from deskpulse.operators.joins import join_lookup
from deskpulse.plans import current
from deskpulse.sources.tables import HelpDesk

NEW = "new"
AGENT_TURN = "agent_turn"
CUSTOMER_TURN = "customer_turn"
SNOOZED = "snoozed"
CLOSED = "closed"


def requested_status() -> Column:
    """Return an event's target status, or null if it has none. A closed conversation may ignore the transition."""
    return (
        when(fields.is_event_type(fields.CLOSE), CLOSED)
        .when(fields.is_event_type(fields.SNOOZE), SNOOZED)
        .when(fields.sent_by(fields.CUSTOMER), AGENT_TURN)
        .when(fields.sent_by(fields.AGENT), CUSTOMER_TURN)
    )


def compute_time_in_status(conversations: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the seconds each conversation spent in each status. `events` must have `part_group` and `sender`.

    A conversation is closed when the latest of its close events and customer messages is a close event. This lets
    the transition rules run as window functions, so a skewed conversation can be split across tasks.
    """
    start_times = conversations.select(
        "conversation_id", "agent_id", col("created_at").alias("opened_at")
    )
    target_status = col("wanted")
    event_time = col("created_at")

    def select_status_events(df: DataFrame) -> DataFrame:
        status_events = df.select(
            "conversation_id", *current.EVENT_ORDER, requested_status().alias("wanted")
        ).dropna()
        matched_events = join_lookup(
            status_events, start_times, "conversation_id", how="inner"
        )
        return matched_events.filter(event_time >= col("opened_at")).select(
            status_events.columns
        )

    status_events, as_of = current.materialize_with_max_event_time(
        events, select_status_events
    )
    close_or_reopen = when(
        target_status.isin(CLOSED, AGENT_TURN), struct(*current.EVENT_ORDER, "wanted")
    )
    windowed = ordered.scan_materialized(
        status_events,
        ["conversation_id"],
        current.EVENT_ORDER,
        gate=ordered.max_before(close_or_reopen),
        wanted_before=ordered.previous("wanted"),
        next_at=ordered.lead_value("created_at"),
    )

    was_closed = is_true(col("gate.wanted") == CLOSED)
    previous_status = when(was_closed, CLOSED).otherwise(
        coalesce("wanted_before", lit(NEW))
    )
    status = when(was_closed & (target_status != AGENT_TURN), CLOSED).otherwise(
        target_status
    )
    duration = times.exact_seconds_between(event_time, coalesce("next_at", as_of))
    event_statuses = AGENT_TURN, CUSTOMER_TURN, SNOOZED, CLOSED
    duration_totals = {
        f"{name}_seconds": F.sum(when(status == name, duration))
        for name in event_statuses
    }
    final_status = F.max(when(col("next_at").isNull(), status))
    final_duration = times.exact_seconds_between(
        F.max(when(status != previous_status, event_time)), as_of
    )
    duration_totals["closed_seconds"] -= when(
        final_status == CLOSED, final_duration
    ).otherwise(0)
    status_summary = windowed.groupBy("conversation_id").agg(
        F.min(event_time).alias("first_at"),
        final_status.alias("status"),
        count_if(status != previous_status).alias("changes"),
        *named(duration_totals),
    )
    return start_times.join(status_summary, "conversation_id", "left").select(
        "conversation_id",
        "agent_id",
        coalesce("status", lit(NEW)).alias("final_status"),
        times.seconds_between(
            "opened_at", coalesce("first_at", greatest("opened_at", as_of))
        ).alias("new_seconds"),
        *(coalesce_zero(name).cast("double").alias(name) for name in duration_totals),
        coalesce_zero("changes").alias("status_changes"),
    )


@job
def conversation_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time each team conversation spent waiting on agents, waiting on the customer, snoozed and closed."""
    desk = HelpDesk(spark, data_dir)
    events = current.events(desk.events, "part_group", fields.sender())
    return compute_time_in_status(current.get_dated_team_conversations(desk), events)
