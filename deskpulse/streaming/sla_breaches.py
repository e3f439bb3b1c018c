"""Streaming detection of first-response SLA breaches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import named
from deskpulse.sources.batch_table import DELETED_COLUMN
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_WAIT_SCHEMA = (
    "conversation_id string, asked_at timestamp_ntz, answered_at timestamp_ntz"
)


def _waited_seconds(clock: DataFrame) -> Column:
    return times.whole_seconds_between(
        "asked_at", coalesce("answered_at", clock.select("now").scalar())
    )


class SlaBreaches(LiveJob):
    """Emits a breach when a first-response wait exceeds the SLA, and retracts it if late data shows a timely reply.

    A state table holds the times of each conversation's first customer message and first agent reply. Each batch
    reads only the conversations it references and writes only those that changed. The clock is the maximum event
    time across all conversations. Unanswered conversations still within the SLA are kept in a small table that every
    batch checks, so a breach is emitted even if the conversation receives no further events.
    """

    name = "live_breaches"
    feeds = {"raw_parts": ["conversation_id", "part_group", "author", "created_at"]}

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.clock = self.table("clock", "now timestamp_ntz")
        self.waits = self.table("waits", _WAIT_SCHEMA, "conversation_id")
        self.not_yet_due = self.table("not_yet_due", _WAIT_SCHEMA)
        self.breaches = self.table("list", _WAIT_SCHEMA, "conversation_id")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        events = streams["raw_parts"].dropna(subset=["conversation_id", "created_at"])
        return events.select("conversation_id", "created_at", fields.sender())

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        event_times = self.clock.read(batch_id - 1).union(batch_df.select("created_at"))
        clock, changed_waits = run_concurrently(
            self.warehouse.spark,
            lambda: self.clock.replace(
                batch_id, event_times.agg(F.max("now").alias("now"))
            ),
            lambda: self.waits.write(batch_id, self._changed_waits(batch_df, batch_id)),
        )
        updated_waits = changed_waits.filter(col("asked_at").isNotNull()).drop(
            DELETED_COLUMN
        )
        waits = (
            self.not_yet_due.read(batch_id - 1)
            .join(updated_waits, "conversation_id", "left_anti")
            .union(updated_waits)
        )
        is_within_sla = _waited_seconds(clock) <= self.targets.sla_seconds

        def get_breach_changes() -> DataFrame:
            retractions = self.breaches.read(
                batch_id - 1,
                updated_waits.filter(is_within_sla).select("conversation_id"),
            )
            upserts = waits.filter(~is_within_sla).withColumn(
                DELETED_COLUMN, lit(False)
            )
            return upserts.union(retractions.withColumn(DELETED_COLUMN, lit(True)))

        run_concurrently(
            self.warehouse.spark,
            lambda: self.breaches.write(batch_id, get_breach_changes()),
            lambda: self.not_yet_due.replace(
                batch_id, waits.filter(col("answered_at").isNull() & is_within_sla)
            ),
        )

    def _changed_waits(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the conversations whose `asked_at` or `answered_at` is new or earlier than the stored value."""
        senders = {"asked_at": fields.CUSTOMER, "answered_at": fields.AGENT}
        time_columns = {
            name: when(fields.sent_by(sender), times.truncate_to_second("created_at"))
            for name, sender in senders.items()
        }
        incoming_waits = batch_df.filter(fields.sent_by(*senders.values())).select(
            "conversation_id", *named(time_columns)
        )
        stored_waits = self.waits.versions(
            batch_id - 1, incoming_waits.select("conversation_id")
        ).withColumn("is_stored", lit(True))

        def get_earliest_times(condition: Column) -> Column:
            return struct(
                *(
                    F.min(when(condition, col(name))).alias(name)
                    for name in time_columns
                )
            )

        return (
            stored_waits.unionByName(incoming_waits, allowMissingColumns=True)
            .groupBy("conversation_id")
            .agg(
                get_earliest_times(lit(True)).alias("new"),
                get_earliest_times(col("is_stored")).alias("old"),
            )
            .filter(col("new") != col("old"))
            .select("conversation_id", "new.*")
        )

    def result(self) -> DataFrame:
        # Compute wait times on read to avoid rewriting unanswered conversations whenever the clock advances.
        wait_seconds = _waited_seconds(self.clock.read())
        status = when(col("answered_at").isNull(), "waiting").otherwise("answered_late")
        return self.breaches.read().withColumns(
            {"waited_seconds": wait_seconds, "status": status}
        )


@job
def stream_sla_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Track conversations that breached the SLA for a first human reply, whether answered late or still waiting."""
    return SlaBreaches(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir), targets
    ).replay()
