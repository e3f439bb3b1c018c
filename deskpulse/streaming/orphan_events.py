"""Streaming detection of orphan events, which were loaded without their parent conversation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from deskpulse.catalog import job
from deskpulse.functions import times
from deskpulse.sources.batch_table import DELETED_COLUMN
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_FIRST_BATCHES_SCHEMA = (
    "first_event_batch timestamp_ntz, first_conversation_batch timestamp_ntz"
)
_FINDING_SCHEMA = (
    f"conversation_id string, status string, {_FIRST_BATCHES_SCHEMA}, event_count long"
)


class OrphanEvents(LiveJob):
    """Flags conversations that are referenced by events but are `missing` or were loaded `late`.

    A stream-stream join could neither wait indefinitely nor retract a finding. Instead, the job stores each
    conversation's earliest load time per feed, and each batch re-evaluates the conversations it references. Events
    are counted only for flagged conversations.
    """

    name = "live_orphans"
    grace_seconds = times.DAY
    feeds = {
        "raw_conversations": ["id", "_sdc_batched_at"],
        "raw_parts": ["id", "conversation_id", "_sdc_batched_at"],
    }

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.events = self.table("events", "conversation_id string, event_id string")
        self.first_batches = self.table(
            "first_batches",
            f"conversation_id string, {_FIRST_BATCHES_SCHEMA}",
            "conversation_id",
        )
        self.findings = self.table("findings", _FINDING_SCHEMA, "conversation_id")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        row_id = col("id")
        batched_at = col("_sdc_batched_at")
        events = streams["raw_parts"].select(
            "conversation_id",
            row_id.alias("event_id"),
            batched_at.alias("first_event_batch"),
        )
        conversations = streams["raw_conversations"].select(
            row_id.alias("conversation_id"),
            batched_at.alias("first_conversation_batch"),
        )
        return events.dropna().unionByName(
            conversations.dropna(), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_conversations, _events = run_concurrently(
            self.warehouse.spark,
            lambda: self.first_batches.write(
                batch_id, self._first_batches(batch_df, batch_id)
            ),
            lambda: self.events.write(
                batch_id, batch_df.select("conversation_id", "event_id").dropna()
            ),
        )
        self.findings.write(
            batch_id, self._changed_findings(affected_conversations, batch_id)
        )

    def _first_batches(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        min_load_times = [
            F.min(name).alias(name)
            for name in ("first_event_batch", "first_conversation_batch")
        ]
        stored_load_times = self.first_batches.versions(
            batch_id - 1, batch_df.select("conversation_id")
        )
        return (
            stored_load_times.unionByName(batch_df.drop("event_id"))
            .groupBy("conversation_id")
            .agg(*min_load_times)
        )

    def _changed_findings(
        self, affected_conversations: DataFrame, batch_id: int
    ) -> DataFrame:
        delay = col("first_conversation_batch") - col("first_event_batch")
        status = when(delay.isNull(), "missing").when(
            delay > times.seconds(self.grace_seconds), "late"
        )
        classified = affected_conversations.dropna(
            subset=["first_event_batch"]
        ).withColumn("status", status)
        flagged = classified.filter(status.isNotNull())
        on_time = classified.filter(status.isNull())
        event_counts = (
            self.events.read(batch_id, flagged.select("conversation_id"))
            .groupBy("conversation_id")
            .agg(count_distinct("event_id").alias("event_count"))
        )
        tombstones = self.findings.read(
            batch_id - 1, on_time.select("conversation_id")
        ).withColumn(DELETED_COLUMN, lit(True))
        return tombstones.unionByName(flagged.join(event_counts, "conversation_id"))

    def result(self) -> DataFrame:
        return self.findings.read()


@job
def stream_orphan_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor both feeds for events whose conversation is missing or arrives more than a day later."""
    return OrphanEvents(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir)
    ).replay()
