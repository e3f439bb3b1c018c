"""Exact quantiles and additive aggregates, without collecting a group's values into a single task.

Spark's `median` and `percentile` buffer a group's values in the memory of one task. Here the rows are first
counted per distinct value, with map-side combining, and the quantiles are computed from that histogram. For whole
seconds or tenths of minutes, the histogram size is bounded by the data's time range, regardless of row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from deskpulse.functions.columns import named, coalesce_zero
from deskpulse.operators import ordered

MEDIAN = {"median": 0.5}


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    value: Column,
    quantiles: Mapping[str, float] = MEDIAN,
    *,
    subtotals: Sequence[Sequence[str]] | None = None,
    fine_grained: bool = False,
    cell: Column | None = None,
) -> DataFrame:
    """Return one row per group with its `totals` and the linearly interpolated `quantiles` of its non-null values.

    Args:
        totals: Additive aggregates, such as counts and sums. They are 0 for empty input.
        subtotals: Grouping sets to aggregate by instead of `keys` alone. A key omitted from a set is null in the
            output, so the keys themselves must be non-null.
        fine_grained: Use for high-cardinality values. The histogram then grows with the row count, so large
            ones are split across tasks.
        cell: Bin expression for a median that will be rounded. Values in the same bin share a histogram row;
            the expression must be non-decreasing in `value`. The median is exact if the middle values fall in
            two bins, and otherwise falls within their bin, so it rounds correctly as long as all values in a bin
            round to the same result.
    """
    sum_exprs = named({name: coalesce_zero(F.sum(name)) for name in totals})
    histogram = df.groupBy(*keys, (value if cell is None else cell).alias("_cell")).agg(
        count(value).alias("_count"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        *named(totals),
    )
    if subtotals is not None:
        histogram = histogram.groupingSets(
            [[*subset, "_cell"] for subset in subtotals], *keys, "_cell"
        ).agg(
            F.sum("_count").alias("_count"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
            *sum_exprs,
        )
    scan = ordered.scan if fine_grained else ordered.scan_small_keys
    ranked = scan(
        histogram,
        keys,
        ["_cell"],
        _before=ordered.sum_before("_count"),
        _size=ordered.total("_count"),
    )
    quantile_exprs = named(
        {name: _quantile(fraction) for name, fraction in quantiles.items()}
    )
    return ranked.groupBy(*keys).agg(*sum_exprs, *quantile_exprs)


def _quantile(fraction: float) -> Column:
    position = (col("_size") - 1) * fraction
    first_index = col("_before")
    last_index = col("_before") + col("_count") - 1
    lower = F.max(when(floor(position).between(first_index, last_index), col("_high")))
    upper = F.max(when(ceil(position).between(first_index, last_index), col("_low")))
    return lower + (upper - lower) * F.max(position - floor(position))
