"""Current state of the help desk: the latest version of every conversation and event.

Callers specify the columns they need, so only those are read, parsed and shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from deskpulse.functions import fields, times
from deskpulse.functions.columns import ColumnLike
from deskpulse.operators import ordered
from deskpulse.operators.joins import with_agent
from deskpulse.operators.versions import latest
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk

EVENT_ORDER = ["created_at", "event_id"]


def conversations(
    raw: DataFrame, *columns: ColumnLike, keep: Column | None = None
) -> DataFrame:
    """Return `conversation_id` and `columns` from each id's latest version, if that version satisfies `keep`."""
    valid_rows = raw.filter(col("id").isNotNull())
    return latest(valid_rows, [col("id").alias("conversation_id")], columns, keep=keep)


def get_dated_conversations(raw: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return current conversations with a non-null creation time, including `created_at` and `week_start`."""
    dated = conversations(
        raw, "created_at", *columns, keep=col("created_at").isNotNull()
    )
    return dated.select("*", times.week_start())


def team_conversations(
    desk: HelpDesk, *columns: ColumnLike, keep: Column | None = None
) -> DataFrame:
    """Return current conversations assigned to a roster agent, with `agent_id` and `agent_name`."""
    return with_agent(
        conversations(desk.conversations, fields.assignee_id(), *columns, keep=keep),
        desk.roster,
    )


def get_dated_team_conversations(desk: HelpDesk, *columns: ColumnLike) -> DataFrame:
    """Return the team's current conversations with a non-null creation time."""
    return with_agent(
        get_dated_conversations(desk.conversations, fields.assignee_id(), *columns),
        desk.roster,
    )


def events(
    raw: DataFrame, *columns: ColumnLike, keep: Column | None = None
) -> DataFrame:
    """Return `event_id`, `conversation_id`, `created_at` and `columns` from each id's latest version.

    An event is dropped if its latest version has a null `conversation_id` or `created_at`, or fails `keep`.
    """
    is_valid = col("conversation_id").isNotNull() & col("created_at").isNotNull()
    return latest(
        raw.filter(col("id").isNotNull()),
        [col("id").alias("event_id")],
        ["conversation_id", "created_at", *columns],
        keep=is_valid if keep is None else is_valid & keep,
    )


def messages(
    raw: DataFrame, *columns: ColumnLike, keep: Column | None = None
) -> DataFrame:
    """Return current message events that satisfy `keep`, with their `sender`."""
    is_message = fields.is_event_type(fields.MESSAGE)
    return events(
        raw,
        fields.sender(),
        *columns,
        keep=is_message if keep is None else is_message & keep
    )


def materialize_with_max_event_time(
    all_events: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Column]:
    """Materialize the output of `transform` and compute the max event time of `all_events` in the same pass."""
    observation = Observation()
    max_time_expr = F.max("created_at").cast("string").alias("now")
    materialized = materialize(
        transform(all_events.observe(observation, max_time_expr))
    )
    # Spark drops an observation when it prunes an empty part of the plan.
    max_event_time = (
        all_events.agg(max_time_expr).first()[0]
        if materialized.isEmpty()
        else observation.get["now"]
    )
    return materialized, lit(max_event_time).cast("timestamp_ntz")


def first_message_time(*author_types: str) -> Column:
    """Return an aggregate expression for the earliest message time among the given author types."""
    return F.min(when(fields.sent_by(*author_types), col("created_at")))


def last_message_time(*author_types: str) -> Column:
    """Return an aggregate expression for the latest message time among the given author types."""
    return F.max(when(fields.sent_by(*author_types), col("created_at")))


def scan_in_event_order(df: DataFrame, **outputs: ordered.Scan) -> DataFrame:
    """Scan each conversation's events in order, splitting very large conversations across tasks to handle skew."""
    return ordered.scan(df, ["conversation_id"], EVENT_ORDER, **outputs)
