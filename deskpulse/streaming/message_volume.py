"""Streaming aggregation of hourly message volume."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, map_from_arrays

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.operators.parsing import with_parsed
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_SLOT_KEYS = ["hour_start", "author_type"]
_SLOT_SCHEMA = "hour_start timestamp_ntz, author_type string"

# Maps each metric to the column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {"messages": "id", "conversations": "conversation_id"}


class MessageVolume(LiveJob):
    """Maintains exact distinct message and conversation counts per hour and author type.

    IDs already counted are stored in a table rather than in Spark's state store, which would retain every message
    indefinitely. Each batch reads only the affected hours and increments their counts by its new IDs.
    """

    name = "live_volume"
    feeds = {
        "raw_parts": ["id", "conversation_id", "part_group", "author", "created_at"]
    }

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.counted = self.table(
            "counted", f"{_SLOT_SCHEMA}, figure string, member string"
        )
        self.hours = self.table(
            "hours", f"{_SLOT_SCHEMA}, messages long, conversations long", *_SLOT_KEYS
        )

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        messages = (
            streams["raw_parts"]
            .dropna(subset=["id", "created_at"])
            .filter(fields.is_event_type(fields.MESSAGE))
        )
        members = map_from_arrays(
            lit(list(_DISTINCT_COUNT_COLUMNS)), array(*_DISTINCT_COUNT_COLUMNS.values())
        )
        return (
            with_parsed(messages, fields.author_type())
            .filter(col("author_type").isin(fields.CUSTOMER, fields.AGENT))
            .select(
                times.hour_start(),
                "author_type",
                explode(members).alias("figure", "member"),
            )
            .filter(col("member").isNotNull())
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = batch_df.select("hour_start")
        new_ids = batch_df.distinct().join(
            self.counted.read(batch_id - 1, affected_hours),
            batch_df.columns,
            "left_anti",
        )
        count_deltas = (
            self.counted.write(batch_id, new_ids)
            .groupBy(*_SLOT_KEYS)
            .agg(
                *(
                    count_if(col("figure") == metric).alias(metric)
                    for metric in _DISTINCT_COUNT_COLUMNS
                )
            )
        )
        counts = self.hours.read(batch_id - 1, affected_hours).union(count_deltas)
        self.hours.write(
            batch_id,
            counts.groupBy(*_SLOT_KEYS).agg(
                *(F.sum(metric).alias(metric) for metric in _DISTINCT_COUNT_COLUMNS)
            ),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


@job
def stream_message_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count customer and agent messages per hour as they arrive, deduplicating redelivered rows."""
    return MessageVolume(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir)
    ).replay()
