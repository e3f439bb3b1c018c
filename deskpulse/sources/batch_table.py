"""Idempotent appends and upserts on plain Parquet, for jobs that must tolerate interruption at any point.

Each batch writes only its changed rows, to a directory named after its batch ID, and depends only on earlier
batches. A retry therefore overwrites its own output with the same rows. A directory is committed once Spark has
written its success marker. No other data is ever deleted; `superseded` lists the directories that are safe to remove.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from deskpulse.operators.joins import filter_by_keys
from deskpulse.operators.versions import latest
from deskpulse.sources.warehouse import Warehouse

DELETED_COLUMN = "_deleted"
_BATCH_COLUMN = "_batch"

# The first and last batch ID (inclusive) whose changes are stored in a directory.
_BatchRange = tuple[int, int]


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table updated incrementally by batches numbered from 0.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The upsert keys. A row replaces earlier rows with the same keys. Without keys, batches only append.
        fold_size: The number of directories merged into one sorted directory at each compaction level. Read and
            write amplification therefore grow only logarithmically with the number of batches.
    """

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str] = ()
    fold_size: int = 16

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows and return the stored copy.

        A row with the optional `DELETED_COLUMN` flag set deletes its key, unless the batch also upserts that key.
        """
        self._fold_before(batch_id)
        return self._store((batch_id, batch_id), rows)

    def replace(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a full snapshot of the table as of a batch and return the stored copy."""
        return self._store((0, batch_id), rows)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's state after batch `as_of`, which defaults to the latest batch.

        `among` is a single-column DataFrame of values to filter by. Its column must be a key if the table has any.
        """
        return (
            self._changes(self._spans(as_of), among)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def versions(self, as_of: int, among: DataFrame | None = None) -> DataFrame:
        """Like `read`, but skip deduplication to avoid a shuffle. The result may include superseded rows."""
        return (
            self._rows(self._spans(as_of), among)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, _BATCH_COLUMN)
        )

    def superseded(self) -> list[str]:
        """List the directories that are no longer needed to read the table or retry the latest batch."""
        committed = self._finished()
        latest_batch_id = max((last for _, last in committed), default=0)
        required = {*self._spans(latest_batch_id), *self._spans(latest_batch_id - 1)}
        return [
            self.warehouse.path(self._folder(batch_range))
            for batch_range in sorted(set(committed) - required)
        ]

    def _rows(
        self, ranges: Sequence[_BatchRange], among: DataFrame | None
    ) -> DataFrame:
        reader = self.warehouse.spark.read.schema(
            f"{self.schema}, {DELETED_COLUMN} boolean, {_BATCH_COLUMN} long"
        )
        if not ranges:
            return reader.parquet().limit(0)
        df = reader.parquet(
            *(self.warehouse.path(self._folder(batch_range)) for batch_range in ranges)
        )
        return df if among is None else filter_by_keys(df, among)

    def _changes(
        self, ranges: Sequence[_BatchRange], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the net changes across the given batch ranges, including tombstones."""
        df = self._rows(ranges, among)
        columns = [name for name in df.columns if name != _BATCH_COLUMN]
        if self.keys and len(ranges) > 1:
            value_cols = [name for name in columns if name not in self.keys]
            df = latest(
                df,
                self.keys,
                value_cols,
                order=struct(_BATCH_COLUMN, ~col(DELETED_COLUMN)),
            )
        return df.select(columns)

    def _fold_before(self, batch_id: int) -> None:
        num_batches = 1
        while batch_id > 0 and batch_id % (num_batches * self.fold_size) == 0:
            num_batches *= self.fold_size
        ranges = (
            [r for r in self._spans(batch_id - 1) if r[0] >= batch_id - num_batches]
            if num_batches > 1
            else []
        )
        if len(ranges) > 1:
            changes = self._changes(ranges)
            retained = (
                changes.filter(~col(DELETED_COLUMN))
                if num_batches == batch_id
                else changes
            )
            sorted_df = (
                retained.orderBy(*self.keys)
                if self.keys
                else retained.sortWithinPartitions(retained.columns[0])
            )
            self._store((batch_id - num_batches, batch_id - 1), sorted_df)

    def _store(self, batch_range: _BatchRange, rows: DataFrame) -> DataFrame:
        flagged = (
            rows
            if DELETED_COLUMN in rows.columns
            else rows.withColumn(DELETED_COLUMN, lit(False))
        )
        versioned = flagged.withColumn(_BATCH_COLUMN, lit(batch_range[1]).cast("long"))
        return self.warehouse.replace(self._folder(batch_range), versioned).drop(
            _BATCH_COLUMN
        )

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.name}/batches-{batch_range[0]}-{batch_range[1]}"

    def _finished(self) -> list[_BatchRange]:
        name_parts = (
            dir_name.split("-")
            for dir_name in self.warehouse.finished_tables(self.name)
        )
        return [(int(first), int(last)) for _, first, last in name_parts]

    def _spans(self, as_of: int | None) -> list[_BatchRange]:
        """Return the fewest committed ranges that cover all batches through `as_of`, newest first."""
        selected: list[_BatchRange] = []
        for first, last in sorted(self._finished(), key=lambda r: (-r[1], r[0])):
            if (as_of is None or last <= as_of) and (
                not selected or last < selected[-1][0]
            ):
                selected.append((first, last))
        return selected
