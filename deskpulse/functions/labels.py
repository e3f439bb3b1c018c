"""Display labels for reports: French calendar labels and status colours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    day,
    element_at,
    get,
    lit,
    month,
    nullif,
    when,
    year,
)

from deskpulse.functions.columns import ColumnLike, as_column
from deskpulse.targets import Band

# French weekday and month names, as displayed in reports.
DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]
SHORT_DAY_NAMES = ["Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim"]
SHORT_MONTH_NAMES = [
    "jan",
    "fév",
    "mar",
    "avr",
    "mai",
    "jun",
    "jul",
    "aoû",
    "sep",
    "oct",
    "nov",
    "déc",
]


def day_label(days_since_monday: ColumnLike, short: bool = False) -> Column:
    """Return the French name of a weekday."""
    return get(lit(SHORT_DAY_NAMES if short else DAY_NAMES), days_since_monday).alias(
        "day_label"
    )


def week_label(week_start: ColumnLike = "week_start") -> Column:
    """A week's span, like `6 – 12 jan 2025` or, across months, `30 déc – 5 jan 2025`."""
    week_end = date_add(week_start, 6)
    month_names = lit(SHORT_MONTH_NAMES)
    start_month, end_month = (
        element_at(month_names, month(date)) for date in (week_start, week_end)
    )
    start_parts = [day(week_start).cast("string"), nullif(start_month, end_month)]
    end_parts = [day(week_end).cast("string"), end_month, year(week_end).cast("string")]
    return concat_ws(" ", *start_parts, lit("–"), *end_parts).alias("week_label")


def status_colour(metric: ColumnLike, band: Band) -> Column:
    """Classify a metric as `green`, `amber` or `red` using the band's thresholds. Null metrics return null."""
    direction = 1 if band.green >= band.amber else -1
    score = as_column(metric) * direction
    return (
        when(score >= band.green * direction, "green")
        .when(score >= band.amber * direction, "amber")
        .when(score.isNotNull(), "red")
    )
