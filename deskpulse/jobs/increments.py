"""Incremental processing of loader batches, including late and out-of-order arrivals."""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deskpulse.functions import times
from deskpulse.operators.joins import filter_by_keys
from deskpulse.shared_folder import materialize
from deskpulse.sources.batch_table import BatchTable
from deskpulse.sources.warehouse import Warehouse

BATCHED_AT = "_sdc_batched_at"

_LOAD_COLUMNS = ["table_name", BATCHED_AT, "count"]

_log = logging.getLogger(__name__)


class Increment(NamedTuple):
    """One incremental run over the previously unprocessed batches with timestamps at or before `through`."""

    number: int
    through: datetime


class LoadLedger:
    """Persistent log of the batches a job has applied, with row counts per table and batch timestamp.

    A single high-water mark is not enough: one table may lag another, and a batch may arrive late or in parts.
    Any batch whose row count differs from the recorded count is reprocessed in full, so processing must be idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        schema = f"table_name string, {BATCHED_AT} timestamp_ntz, count long, number int, through timestamp_ntz"
        self.table = BatchTable(warehouse, name, schema)

    def increments(self) -> list[Increment]:
        """Return the applied increments, oldest first."""
        return sorted(
            Increment(*row)
            for row in self.table.read().select(*Increment._fields).distinct().collect()
        )

    def last(self) -> Increment | None:
        """Return the latest applied increment, or None if there are none."""
        return max(self.increments(), default=None)

    def catch_up(
        self,
        tables: Mapping[str, DataFrame],
        cutoffs: Iterable[datetime],
        apply_fn: Callable[..., None],
    ) -> list[Increment]:
        """Apply the pending batches up to each cutoff and return all increments, including earlier ones.

        For each cutoff with pending batches, `apply_fn` receives the increment number and each table's rows from
        those batches. An increment is recorded only after `apply_fn` returns, so a retry reuses the same number.
        """
        tagged_dfs = (
            raw_df.select(lit(name).alias("table_name"), BATCHED_AT)
            for name, raw_df in tables.items()
        )
        batch_counts = (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("table_name", BATCHED_AT)
            .count()
        )
        pending_batches = materialize(
            batch_counts.join(self.table.read(), _LOAD_COLUMNS, "left_anti")
        )
        applied_increments = self.increments()
        for cutoff in sorted(cutoffs):
            is_due = col(BATCHED_AT) <= times.literal(cutoff)
            due_batches, pending_batches = pending_batches.filter(
                is_due
            ), pending_batches.filter(~is_due)
            if due_batches.isEmpty():
                continue
            increment_number = len(applied_increments)
            batch_keys = {
                name: due_batches.filter(col("table_name") == name).select(BATCHED_AT)
                for name in tables
            }
            apply_fn(
                increment_number,
                *(
                    filter_by_keys(raw_df, batch_keys[name])
                    for name, raw_df in tables.items()
                ),
            )
            self.table.write(
                increment_number,
                due_batches.withColumns(
                    {"number": lit(increment_number), "through": times.literal(cutoff)}
                ),
            )
            applied_increments.append(Increment(increment_number, cutoff))
            _log.info(
                "Applied increment %d, with batches through %s",
                increment_number,
                cutoff,
            )
        return applied_increments


def get_batch_time_range(raw_df: DataFrame) -> tuple[datetime, datetime] | None:
    """Return a raw table's earliest and latest batch timestamps, or None if it is empty."""
    start, end = raw_df.agg(F.min(BATCHED_AT), F.max(BATCHED_AT)).first()
    return None if start is None else (start, end)


def compute_batch_cutoffs(raw_df: DataFrame, num_intervals: int) -> list[datetime]:
    """Return cutoffs that split a raw table's batch time range into `num_intervals` equal intervals."""
    if (time_range := get_batch_time_range(raw_df)) is None:
        return []
    start, end = time_range
    return [end - (end - start) * step / num_intervals for step in range(num_intervals)]
