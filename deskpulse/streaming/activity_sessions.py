"""Streaming sessionization of agent activity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sequence,
    struct,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import coalesce_zero
from deskpulse.operators.joins import with_authoring_agent
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.spans import sessionize_spans
from deskpulse.shared_folder import materialize
from deskpulse.sources.batch_table import DELETED_COLUMN
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_SESSION_SCHEMA = """
    session_id string, agent_id long, started_at timestamp_ntz, ended_at timestamp_ntz, actions long, conversations long
"""
_SPAN_COLUMNS = ["agent_id", "started_at", "ended_at"]

# Maps each metric to the column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"actions": "event_id", "conversations": "conversation_id"}


class ActivitySessions(LiveJob):
    """Groups each agent's actions into sessions by inactivity gap. A late action may extend a session or merge two.

    `session_window` would require a watermark and collect all of a session's IDs in one task to count them. This job
    merges only time intervals per agent. IDs already counted are stored in a state table, so each batch increments
    the stored counts by its new IDs, regardless of session length. When sessions merge, the IDs of the smaller
    sessions are reassigned to the largest.
    """

    name = "live_activity"
    break_seconds = 30 * times.MINUTE
    feeds = {"raw_parts": ["id", "conversation_id", "author", "created_at"]}

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.counted = self.table(
            "counted", "member string, figure string, session_id string"
        )
        self.sessions = self.table("sessions", _SESSION_SCHEMA, "session_id")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        events = streams["raw_parts"].dropna(subset=["id", "created_at"])
        agent_events = with_parsed(
            events.filter(fields.author_type().eqNullSafe(fields.AGENT)),
            fields.author_id(),
        )
        return with_authoring_agent(agent_events, self.desk.roster).select(
            times.period_number("created_at", self.break_seconds).alias("period"),
            "agent_id",
            "created_at",
            col("id").alias("event_id"),
            "conversation_id",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_sessions = materialize(
            self._touched_sessions(batch_df, self._neighbours(batch_df, batch_id))
        )
        id_mapping = affected_sessions.select(
            "session_id", explode("unites").alias("old_id")
        ).filter("old_id != session_id")
        count_deltas = (
            self.counted.write(
                batch_id,
                self._unseen(batch_df, affected_sessions, id_mapping, batch_id),
            )
            .groupBy("session_id")
            .agg(
                *(
                    count_if(col("figure") == metric).alias(metric)
                    for metric in _DISTINCT_COUNT_COLUMNS
                )
            )
        )
        totals = [
            (coalesce_zero(f"largest.{metric}") + coalesce_zero(metric)).alias(metric)
            for metric in _DISTINCT_COUNT_COLUMNS
        ]
        upserts = affected_sessions.join(count_deltas, "session_id", "left").select(
            "session_id", *_SPAN_COLUMNS, *totals
        )
        tombstones = id_mapping.select(
            col("old_id").alias("session_id"), lit(True).alias(DELETED_COLUMN)
        )
        self.sessions.write(
            batch_id,
            upserts.withColumn(DELETED_COLUMN, lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            ),
        )

    def _neighbours(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions within one inactivity gap of the batch's event-time range."""
        min_time, max_time = map(
            times.literal,
            batch_df.agg(F.min("created_at"), F.max("created_at")).first(),
        )
        gap = times.seconds(self.break_seconds)
        is_within_gap = (col("ended_at") > min_time - gap) & (
            col("started_at") < max_time + gap
        )
        return self.sessions.read(
            batch_id - 1,
            self.sessions.versions(batch_id - 1)
            .filter(is_within_gap)
            .select("session_id"),
        )

    def _touched_sessions(
        self, actions: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return the sessions that contain a new action.

        `unites` lists the stored sessions merged into each one, and `largest` holds the counts and ID of the largest.
        """
        new_spans = actions.groupBy("agent_id", "period").agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
        spans = new_spans.unionByName(stored_sessions, allowMissingColumns=True)
        return (
            sessionize_spans(
                spans, ["agent_id"], self.break_seconds, bridge_exact_gap=False
            )
            .groupBy("agent_id", "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.min("period").alias("period"),
                collect_list("session_id").alias("unites"),
                F.max(struct(*_DISTINCT_COUNT_COLUMNS, "session_id")).alias("largest"),
            )
            .filter(col("period").isNotNull())
            .withColumn(
                "session_id",
                coalesce("largest.session_id", concat_ws("/", "period", "agent_id")),
            )
        )

    def _unseen(
        self,
        batch_df: DataFrame,
        affected_sessions: DataFrame,
        id_mapping: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the event and conversation IDs not yet counted for each affected session.

        The broadcast periods and sessions are bounded by the roster size and the date range.
        """
        period_bounds = (
            times.period_number(column, self.break_seconds)
            for column in ("started_at", "ended_at")
        )
        periods = affected_sessions.select(
            "session_id", "agent_id", explode(sequence(*period_bounds)).alias("period")
        )
        members = explode(
            map_from_arrays(
                lit(list(_DISTINCT_COUNT_COLUMNS)),
                array(*_DISTINCT_COUNT_COLUMNS.values()),
            )
        )
        session_events = batch_df.join(broadcast(periods), ["agent_id", "period"])
        incoming_ids = session_events.select(
            "session_id", members.alias("figure", "member")
        ).dropna()
        reassigned_ids = self.counted.read(
            batch_id - 1, id_mapping.select(col("old_id").alias("session_id"))
        )
        reassigned_ids = (
            reassigned_ids.withColumnRenamed("session_id", "old_id")
            .join(broadcast(id_mapping), "old_id")
            .drop("old_id")
        )
        candidate_ids = materialize(reassigned_ids.unionByName(incoming_ids).distinct())
        # Look up each metric separately: reads are pruned by range, and event and conversation IDs have different ranges.
        counted_ids = (
            self.counted.read(
                batch_id - 1,
                candidate_ids.filter(col("figure") == metric).select("member"),
            )
            for metric in _DISTINCT_COUNT_COLUMNS
        )
        return candidate_ids.join(
            DataFrame.union(*counted_ids), candidate_ids.columns, "left_anti"
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("session_id")


@job
def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each agent's stream of actions into periods of active work."""
    return ActivitySessions(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir)
    ).replay()
