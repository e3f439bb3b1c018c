"""Window functions for skewed keys that may be too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and a single conversation can account for a third of
the event log. `scan` uses a plain window only for small keys. For hot keys it computes the same results in steps:

1. range-partition the ordered rows into evenly sized blocks, regardless of how they are distributed over time;
2. apply the function within each block, and again over one summary row per key and block;
3. broadcast the cross-block results and combine them with each row's block-local result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from deskpulse.functions.columns import ColumnLike, named, coalesce_zero
from deskpulse.shared_folder import materialize

# Session config for the approximate row count above which a key is hot. It never affects results.
HOT_ROWS_SETTING = "spark.deskpulse.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Only the largest keys are split into blocks. Any key beyond this limit holds less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

_SAMPLE_ROWS_PER_HOT_KEY = 100
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed from per-block partial results.

    Attributes:
        over: Applies the function to a value over an ordered window.
        summarize: Aggregates a block into one summary, given the value and the sort key.
        combine: Merges a row's block-local `over` result with the `over` result across block summaries.
    """

    value: ColumnLike
    over: Callable[[ColumnLike, WindowSpec], Column]
    summarize: Callable[[ColumnLike, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnLike) -> Scan:
    """Return the previous row's value, or null for a key's first row. Wrap nullable values in a struct."""
    return Scan(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: ColumnLike) -> Scan:
    """Return the next row's value, or null for a key's last row. Wrap nullable values in a struct."""
    return Scan(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnLike) -> Scan:
    """Return the sum over all preceding rows, or 0 for a key's first row."""
    return Scan(
        value,
        over=lambda column, window: coalesce_zero(
            F.sum(column).over(_preceding_frame(window))
        ),
        summarize=lambda column, _order: F.sum(column),
        combine=lambda local_sum, block_offset: local_sum + block_offset,
    )


def row_index() -> Scan:
    """Return each row's zero-based index within its key."""
    return sum_before(lit(1))


def min_before(value: ColumnLike) -> Scan:
    """Return the minimum over all preceding rows, or null if none has a value."""
    return Scan(
        value,
        over=lambda column, window: F.min(column).over(_preceding_frame(window)),
        summarize=lambda column, _order: F.min(column),
        combine=least,
    )


def max_before(value: ColumnLike) -> Scan:
    """Return the maximum over all preceding rows, or null if none has a value."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summarize=lambda column, _order: F.max(column),
        combine=greatest,
    )


def total(value: ColumnLike) -> Scan:
    """Return the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, _order: F.sum(column),
        combine=lambda _local_sum, key_total: key_total,
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], **outputs: Scan
) -> DataFrame:
    """Add one column per output, computed over each key's rows in ascending `order`, which must have no ties.

    `rows` is materialized eagerly, so it is computed only once.
    """
    return scan_materialized(materialize(rows), keys, order, **outputs)


def scan_materialized(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], **outputs: Scan
) -> DataFrame:
    """Run `scan` on rows that are already materialized and therefore cheap to read repeatedly."""
    conf = rows.sparkSession.conf
    hot_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    key_hash = xxhash64(struct(*keys))
    hot_key_counts = _estimate_hot_keys(
        rows.select(key_hash.alias("key")), hot_threshold
    )
    if not hot_key_counts:
        return scan_small_keys(rows, keys, order, **outputs)

    max_blocks = _BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        math.ceil(sum(hot_key_counts.values()) / hot_threshold), max_blocks
    )
    is_hot = key_hash.isin(list(hot_key_counts))
    small_key_results = scan_small_keys(rows.filter(~is_hot), keys, order, **outputs)
    return small_key_results.unionByName(
        _scan_in_blocks(rows.filter(is_hot), keys, order, num_blocks, outputs)
    )


def scan_small_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], **outputs: Scan
) -> DataFrame:
    """Run `scan` as a plain, lazy window, for keys whose row counts are known to be bounded."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: spec.over(spec.value, window) for name, spec in outputs.items()}
    )


def _estimate_hot_keys(keys: DataFrame, hot_threshold: int) -> dict[int, float]:
    """Estimate the row counts of hot keys. A sample is enough, since it only affects the execution strategy."""
    fraction = min(_SAMPLE_ROWS_PER_HOT_KEY / hot_threshold, 1.0)
    key_counts = (
        keys.sample(fraction, seed=0)
        .groupBy("key")
        .agg((count("*") / fraction).alias("size"))
    )
    return dict(
        key_counts.filter(col("size") > hot_threshold)
        .orderBy(desc("size"))
        .take(_MAX_HOT_KEYS)
    )


def _scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    num_blocks: int,
    outputs: Mapping[str, Scan],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure the rows and their summaries use the same bounds.
    blocks = materialize(
        rows.repartitionByRange(num_blocks, *keys, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    block_key = [*keys, "_block"]
    summaries = blocks.groupBy(*block_key).agg(
        *named(
            {
                name: spec.summarize(spec.value, struct(*order))
                for name, spec in outputs.items()
            }
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    # Each key spans a contiguous range of blocks, so there are fewer summary rows than blocks plus hot keys.
    cross_block_results = summaries.select(
        struct(*block_key).alias("_for"),
        struct(
            *named(
                {
                    name: spec.over(name, summary_window)
                    for name, spec in outputs.items()
                }
            )
        ).alias("_outside"),
    )
    return (
        scan_small_keys(blocks, block_key, order, **outputs)
        .join(broadcast(cross_block_results), struct(*block_key) == col("_for"))
        .withColumns(
            {
                name: spec.combine(col(name), col("_outside")[name])
                for name, spec in outputs.items()
            }
        )
        .drop("_block", "_for", "_outside")
    )
