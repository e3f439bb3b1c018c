"""Base class for streaming jobs: source feeds, checkpointing and historical replay.

The loader delivers rows days late and corrects old ones, so no job uses a watermark, which would drop those rows.
Results are `BatchTable`s versioned by micro-batch ID. Writes are idempotent: when Spark retries a micro-batch after
a failure, it overwrites that batch's output, so no rows are lost or duplicated.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskpulse.jobs.increments import BATCHED_AT
from deskpulse.operators.joins import filter_by_keys
from deskpulse.shared_folder import materialize
from deskpulse.sources.batch_table import BatchTable
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently
from deskpulse.targets import DEFAULTS, Targets

NUM_DELIVERIES = 3

_LANDING_DIR_PREFIX = "through-sequence-"


class LiveJob(ABC):
    """A streaming query that incrementally maintains a result in `warehouse`. Static tables come from `desk`."""

    name: ClassVar[str]
    feeds: ClassVar[Mapping[str, Sequence[str]]]
    """Maps each raw source table to the columns the job reads from it."""

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        self.desk = desk
        self.warehouse = warehouse
        self.targets = targets

    @abstractmethod
    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Build the streaming DataFrame from one input stream per feed."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result. Safe to read while the query is running."""

    def table(self, suffix: str, schema: str, *keys: str) -> BatchTable:
        """Return a `BatchTable` whose name is prefixed with this job's name."""
        return BatchTable(self.warehouse, f"{self.name}_{suffix}", schema, keys)

    def read_feeds(
        self, landing_dir: str, max_bytes_per_batch: int = 64 << 30
    ) -> dict[str, DataFrame]:
        """Create one stream per feed, reading Parquet files recursively from `<landing_dir>/<raw table>`."""
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": max_bytes_per_batch,
        }
        return {
            feed: self.warehouse.spark.readStream.options(**options)
            .schema(StructType([SCHEMAS[feed][name] for name in columns]))
            .parquet(f"{landing_dir}/{feed}")
            for feed, columns in self.feeds.items()
        }

    def start(
        self, streams: Mapping[str, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as `1 minute`, or `availableNow` if none is given."""
        writer = (
            self.prepare(streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"{self.name}_checkpoint")
            )
            .foreachBatch(self._process)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def replay(self, deliveries: int = NUM_DELIVERIES) -> DataFrame:
        """Replay the stored raw tables through the query in load order and return the result.

        Only rows missing from the landing zone are delivered, regardless of sequence number. A rerun therefore
        resumes an interrupted replay or picks up newly appended rows.
        """
        landing = Warehouse(
            self.warehouse.spark, self.warehouse.path(f"{self.name}_landing")
        )
        upper_bounds = {
            feed: _compute_range_bounds(self.desk.table(feed), deliveries)
            for feed in self.feeds
        }
        for feed in self.feeds:
            self._land_stragglers(landing, feed)
        for index in range(deliveries):
            run_concurrently(
                landing.spark,
                *(
                    partial(self._land, landing, feed, upper_bounds[feed][index])
                    for feed in upper_bounds
                ),
            )
            self.start(self.read_feeds(landing.root)).awaitTermination()
        return self.result()

    def _land(self, landing: Warehouse, feed: str, upper_bound: int) -> None:
        last_sequence = _get_last_landed_sequence(landing, feed)
        if last_sequence is None or last_sequence < upper_bound:
            sequence = col("_sdc_sequence")
            is_in_range = (
                sequence <= upper_bound
                if last_sequence is None
                else sequence.between(last_sequence + 1, upper_bound)
            )
            landing.replace(
                f"{feed}/{_LANDING_DIR_PREFIX}{upper_bound}",
                self._raw_rows(feed, is_in_range),
            )

    def _land_stragglers(self, landing: Warehouse, feed: str) -> None:
        """Backfill out-of-order rows at or below the last landed sequence number.

        Only loader batches whose row count changed are compared.
        """
        if (last_sequence := _get_last_landed_sequence(landing, feed)) is None:
            return
        expected = self._raw_rows(feed, col("_sdc_sequence") <= last_sequence)
        folders = landing.finished_tables(feed)
        paths = (landing.path(f"{feed}/{folder}") for folder in folders)
        landed = landing.spark.read.schema(expected.schema).parquet(*paths)
        changed_batches = (
            expected.groupBy(BATCHED_AT)
            .count()
            .subtract(landed.groupBy(BATCHED_AT).count())
        )
        changed_batches = materialize(changed_batches.select(BATCHED_AT))
        if not changed_batches.isEmpty():
            missing = filter_by_keys(expected, changed_batches).exceptAll(
                filter_by_keys(landed, changed_batches)
            )
            landing.replace(f"{feed}/stragglers-{len(folders)}", missing)

    def _raw_rows(self, feed: str, condition: Column) -> DataFrame:
        return (
            self.desk.table(feed)
            .filter(condition)
            .select(*dict.fromkeys([*self.feeds[feed], BATCHED_AT]))
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.update(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def _get_last_landed_sequence(landing: Warehouse, feed: str) -> int | None:
    folders = (
        folder
        for folder in landing.finished_tables(feed)
        if folder.startswith(_LANDING_DIR_PREFIX)
    )
    return max(
        (int(folder.removeprefix(_LANDING_DIR_PREFIX)) for folder in folders),
        default=None,
    )


def _compute_range_bounds(raw_df: DataFrame, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of `num_ranges` equal-width sequence ranges covering a raw table."""
    min_sequence, max_sequence = (
        bound or 0
        for bound in raw_df.agg(F.min("_sdc_sequence"), F.max("_sdc_sequence")).first()
    )
    return [
        min_sequence + (max_sequence - min_sequence) * step // num_ranges
        for step in range(1, num_ranges + 1)
    ]
