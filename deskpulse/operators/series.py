"""Operators for small, aggregated DataFrames whose row count is bounded by the date range and roster size.

Some of them run in a single task, so none should be used on conversation-level or event-level data.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lag,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from deskpulse.functions.columns import ColumnLike


def weekly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by week, oldest first."""
    return Window.partitionBy(*keys).orderBy("week_start")


def lag_week(metric: ColumnLike, *keys: str) -> Column:
    """Return the value of `metric` in the series' previous observed week; weeks without rows are skipped."""
    return lag(metric).over(weekly_window(*keys))


def position(*order_by: ColumnLike) -> Column:
    """Return a 1-based row number. Unlike row order, it is preserved when the report is written."""
    return row_number().over(Window.orderBy(*order_by)).alias("position")


def row_number_newest_first(*tiebreakers: ColumnLike) -> Column:
    """Return the row number ordered by week descending, with null weeks last."""
    return position(col("week_start").desc_nulls_last(), *tiebreakers)


def largest(metric: ColumnLike) -> Column:
    """Return the maximum of `metric` over all rows."""
    return F.max(metric).over(Window.partitionBy())


def densify_weeks(observed: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return one row per observed week and member of a small dimension, such as the roster.

    `observed` has `week_start`, `key` and metric columns, with at most one row per week and member. A row with a
    null key only marks its week as observed. The result has the week, the member's columns and the metrics, which
    are null where the member has no row. `observed` is computed only once.
    """
    metric_cols = [name for name in observed.columns if name not in ("week_start", key)]
    entry = when(col(key).isNotNull(), struct(key, struct(*metric_cols)))
    weeks = observed.groupBy("week_start").agg(
        map_from_entries(collect_list(entry)).alias("_by_member")
    )
    return (
        weeks.withColumn(
            "_members", members.agg(collect_list(struct(*members.columns))).scalar()
        )
        .select("week_start", "_by_member", inline("_members"))
        .withColumn("_figures", try_element_at("_by_member", key))
        .select("week_start", *members.columns, "_figures.*")
    )
