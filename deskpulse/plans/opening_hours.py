"""Business calendar calculations: elapsed business time and holiday detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lead,
    least,
    sequence,
    struct,
    weekday,
    when,
)

from deskpulse.functions import times
from deskpulse.functions.columns import is_true, coalesce_zero, integer_divide
from deskpulse.operators.joins import broadcast_if_small
from deskpulse.operators.spans import sessionize_spans


def _build_timeline(intervals: DataFrame) -> DataFrame:
    """Build segments from each opening time to the next, in seconds since year 1, with one row per day covered."""
    spans = intervals.select(
        col("opens_at").alias("started_at"), col("closes_at").alias("ended_at")
    )
    merged_intervals = (
        sessionize_spans(spans, [], 0, bridge_exact_gap=True)
        .groupBy("run")
        .agg(
            times.seconds_since_year_one(F.min("started_at")).alias("_opens"),
            times.seconds_since_year_one(F.max("ended_at")).alias("_closes"),
        )
    )
    window = Window.orderBy("run")
    duration = col("_closes") - col("_opens")
    segments = merged_intervals.filter(duration > 0).select(
        "_opens",
        "_closes",
        coalesce(lead("_opens").over(window) - 1, "_closes").alias("_last_second"),
        (F.sum(duration).over(window) - duration).alias("_open_before"),
    )
    days = sequence(
        *(integer_divide(col(bound), times.DAY) for bound in ("_opens", "_last_second"))
    )
    return segments.withColumn("_day", explode(days))


def with_business_clock(
    df: DataFrame, calendar: DataFrame, **time_cols: str
) -> DataFrame:
    """For each `name=time column`, add a struct with the timestamp's position in the business calendar.

    Its fields are `open_seconds`, the cumulative business time since the calendar's start, and `is_open`. Subtract
    two `open_seconds` values to get the business time in an interval of any length. Each column costs one equi-join
    on the day to a lookup table whose size depends only on the calendar.
    """
    intervals = calendar.filter(col("opens_at") < col("closes_at"))
    timeline = _build_timeline(intervals)
    final_close = timeline.agg(F.max("_closes")).scalar()
    second = col("_second")
    join_condition = (
        integer_divide(second, times.DAY) == col("_day")
    ) & second.between(col("_opens"), col("_last_second"))
    business_clock = struct(
        coalesce_zero(
            col("_open_before") + least(second, "_closes") - col("_opens")
        ).alias("open_seconds"),
        is_true(second < col("_closes")).alias("is_open"),
    )
    for name, time_col in time_cols.items():
        clamped = when(
            col(time_col).isNotNull(),
            least(times.seconds_since_year_one(time_col), final_close),
        )
        joined = df.withColumn("_second", clamped).join(
            broadcast_if_small(timeline), join_condition, "left"
        )
        df = joined.withColumn(name, business_clock).drop("_second", *timeline.columns)
    return df


def find_holidays(calendar: DataFrame) -> DataFrame:
    """Infer holidays: non-working local dates in the calendar's range whose day of the week is usually worked."""
    working_days = (
        calendar.filter(col("opens_at") < col("closes_at"))
        .select("local_date")
        .distinct()
    )
    date_range = working_days.agg(
        sequence(F.min("local_date"), F.max("local_date")).alias("dates")
    )
    is_day_off = col("local_date").isNull()
    return (
        date_range.select(explode("dates").alias("date"))
        .join(working_days, col("date") == col("local_date"), "left")
        .withColumn(
            "off_share",
            avg(is_day_off.cast("int")).over(Window.partitionBy(weekday("date"))),
        )
        .filter(is_day_off & (col("off_share") < 0.5))
        .select(col("date").alias("holiday"))
    )
