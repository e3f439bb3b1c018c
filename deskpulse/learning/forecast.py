"""Forecast hourly conversation arrivals.

Each forecast starts from the historical mean volume for its local weekday and hour. Holidays are scaled by the ratio
of actual to mean volume on past holidays, and all hours by the median actual-to-expected ratio of recent weeks.
After the initial aggregation there is one row per hour, so data size depends only on the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    hour,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import times
from deskpulse.functions.columns import coalesce_zero
from deskpulse.plans import current
from deskpulse.plans.opening_hours import find_holidays
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets

HORIZON_WEEKS = 2
RECENT_WEEKS = 6

# Pseudocount that keeps the holiday factor near 1 until the seasonal means of past holidays total about this many arrivals.
HOLIDAY_PRIOR = 50


def count_hourly_arrivals(conversations: DataFrame, weeks_ahead: int = 0) -> DataFrame:
    """Return one row per UTC `hour_start` from the first creation week through `weeks_ahead` weeks after the last.

    `actual` counts the hour's new conversations. `weeks_back` is 0 in the last creation week, and negative after.
    """
    counts = materialize(
        conversations.groupBy(times.hour_start()).agg(count("*").alias("actual"))
    )
    week = times.week_start("hour_start")
    hour_spine = (
        counts.agg(F.min(week).alias("first"), F.max(week).alias("last"))
        .withColumn(
            "monday",
            explode(
                times.week_starts_between("first", date_add("last", 7 * weeks_ahead))
            ),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .select(
            (
                times.start_of_day("monday") + times.seconds(col("hour") * times.HOUR)
            ).alias("hour_start"),
            (datediff("last", "monday") / 7).cast("int").alias("weeks_back"),
        )
    )
    return hour_spine.join(counts, "hour_start", "left").fillna(0, ["actual"])


def predict(
    hourly_arrivals: DataFrame,
    calendar: DataFrame,
    time_zone: str,
    held_out_weeks: int = 0,
) -> DataFrame:
    """Forecast the held-out and future weeks in the output of `count_hourly_arrivals`, using only earlier weeks.

    `baseline` is a naive benchmark: the mean hourly volume over the training period.
    """
    local_time = times.to_local_time("hour_start", time_zone)
    is_training = col("weeks_back") >= held_out_weeks
    is_holiday = col("holiday").isNotNull()
    is_recent = col("weeks_back") < held_out_weeks + RECENT_WEEKS
    weekday_hour_window = Window.partitionBy(
        weekday(times.to_date(local_time)), hour(local_time)
    )
    week_window = Window.partitionBy("weeks_back")
    global_window = Window.partitionBy()

    def sum_holidays_with_prior(column: str) -> Column:
        return (
            coalesce_zero(
                F.sum(when(is_training & is_holiday, col(column))).over(global_window)
            )
            + HOLIDAY_PRIOR
        )

    holiday_factor = when(
        is_holiday, sum_holidays_with_prior("known") / sum_holidays_with_prior("usual")
    ).otherwise(1)
    week_level = try_divide(
        F.sum("known").over(week_window), F.sum("expected").over(week_window)
    )
    return (
        hourly_arrivals.join(
            find_holidays(calendar), times.to_date(local_time) == col("holiday"), "left"
        )
        .withColumn("known", when(is_training, col("actual")))
        .withColumn(
            "usual",
            coalesce_zero(
                avg(when(~is_holiday, col("known"))).over(weekday_hour_window)
            ),
        )
        .withColumn("expected", col("usual") * holiday_factor)
        .withColumn("level", when(is_recent, week_level))
        .withColumn(
            "forecast",
            col("expected") * coalesce(median("level").over(global_window), lit(1)),
        )
        .withColumn("baseline", coalesce_zero(avg("known").over(global_window)))
        .filter(~is_training)
        .select(
            "hour_start", "actual", F.round("forecast", 6).alias("forecast"), "baseline"
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast's mean absolute error (MAE), its bias and the baseline's MAE."""
    error = col("forecast") - col("actual")
    return forecasts.agg(
        count("*").alias("hours"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        avg(error).alias("bias"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_absolute_error"),
    )


@job
def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Backtest the arrival forecast on the latest two weeks, and write the forecast and its error metrics."""
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    hourly_arrivals = count_hourly_arrivals(current.get_dated_team_conversations(desk))
    forecasts = warehouse.replace(
        "volume_forecast",
        predict(hourly_arrivals, desk.calendar, targets.time_zone, HORIZON_WEEKS),
    )
    warehouse.replace("volume_forecast_errors", evaluate_forecasts(forecasts))
    return forecasts.drop("baseline")


@job
def hourly_volume_outlook(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Forecast the team's hourly arrivals over the two weeks after the latest week, for shift planning.

    The latest week is usually incomplete, so it is excluded from training.
    """
    desk = HelpDesk(spark, data_dir)
    hourly_arrivals = count_hourly_arrivals(
        current.get_dated_team_conversations(desk), HORIZON_WEEKS
    ).filter(col("weeks_back") != 0)
    return predict(
        hourly_arrivals, desk.calendar, targets.time_zone, held_out_weeks=1
    ).select("hour_start", "forecast")
