"""The dashboard's reporting model.

Rows are not deduplicated, and rows with a null id are included. Response times and ratings stay fractional, and
non-positive response times are null. Metrics are rounded half to even for display, and series are densified so
that charts have no gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    rint,
    sequence,
    try_divide,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, labels, times
from deskpulse.functions.columns import is_true, coalesce_zero
from deskpulse.functions.ratios import (
    HALF_TO_EVEN,
    percent,
    rounded_percent,
    rounded_ratio,
)
from deskpulse.operators import series
from deskpulse.operators.joins import flag_team, join_lookup
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.quantiles import summarize
from deskpulse.plans.default import find_first_messages
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

STARS = range(1, 6)


def stage_conversations(
    raw: DataFrame, roster: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Parse and flag conversation rows from the raw table or its CSV export."""
    flagged = flag_team(with_parsed(raw, fields.assignee_id()), roster)
    return flagged.withColumn("csat_rating", fields.rating()).select(
        "conversation_id",
        "created_at",
        "assignee_id",
        "csat_rating",
        times.week_start(),
        times.weekday_from_monday(),
        times.hour_of_day(),
        "is_support",
        col("csat_rating").isNotNull().alias("has_csat"),
        is_true(col("csat_rating") >= targets.positive_rating).alias(
            "is_csat_positive"
        ),
        fields.is_priority(),
        fields.tag_names(keep_blank=True).alias("tag_list"),
    )


def build_facts(
    conversations: DataFrame, events: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Add the first response time to staged conversations. `events` must have an `author_type` column."""
    first_message_times = find_first_messages(
        events.filter(fields.is_event_type(fields.MESSAGE))
    )
    first_user_at = col("first_user_at")
    first_admin_at = col("first_admin_at")
    with_frt = join_lookup(
        conversations, first_message_times, "conversation_id"
    ).withColumn(
        "frt_seconds",
        when(
            first_admin_at > first_user_at,
            times.seconds_between(first_user_at, first_admin_at),
        ),
    )
    return with_frt.withColumns(
        {
            "frt_minutes": col("frt_seconds") / times.MINUTE,
            "has_reply": first_admin_at.isNotNull(),
            "sla_met": is_true(col("frt_seconds") <= targets.sla_seconds),
        }
    )


def load_conversations(desk: HelpDesk, targets: Targets = DEFAULTS) -> DataFrame:
    """Load and stage the raw conversations. This is sufficient for metrics that do not use response times."""
    raw = desk.conversations.withColumnRenamed("id", "conversation_id")
    return stage_conversations(raw, desk.roster, targets)


def load_facts(desk: HelpDesk, targets: Targets = DEFAULTS) -> DataFrame:
    """Build facts for all conversation rows directly from the raw tables."""
    return build_facts(
        load_conversations(desk, targets),
        desk.events.select("*", fields.author_type()),
        targets,
    )


def filter_reportable(conversations: DataFrame) -> DataFrame:
    """Filter to the rows that the dashboard reports on: team conversations with a non-null creation time."""
    return conversations.filter(col("is_support") & col("created_at").isNotNull())


def _figures(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the rounded metrics per group. Undefined metrics are null."""
    # Decimal sums are exact, so ties round correctly. Ratings that overflow the decimal type are summed separately.
    decimal_rating = col("csat_rating").try_cast("decimal(20, 6)")
    totals = {
        "conv": count("*"),
        "rated": count("csat_rating"),
        "prio": count_if("is_priority"),
        "positive": count_if("is_csat_positive"),
        "rating_sum": F.sum(decimal_rating),
        "huge_sum": F.sum(when(decimal_rating.isNull(), col("csat_rating"))),
        "replied": count_if("has_reply"),
        "within_sla": count_if("sla_met"),
    }
    # Rounding boundaries for tenths of a minute fall only on multiples of three seconds. Each multiple gets its
    # own histogram bin, as does each open interval between consecutive multiples.
    scaled_frt = col("frt_seconds") / 3
    micros = rint(col("frt_seconds") * times.MICROS_PER_SECOND)
    summary = summarize(
        filter_reportable(facts),
        keys,
        totals,
        micros,
        cell=floor(scaled_frt) + ceil(scaled_frt),
    )
    micros_per_minute = lit(times.MINUTE * times.MICROS_PER_SECOND)
    rating_sum_tenths = (col("rating_sum") * 10).cast("double") + col("huge_sum") * 10
    return summary.select(
        *keys,
        "conv",
        "rated",
        "prio",
        rounded_percent("positive", "rated", 0, HALF_TO_EVEN)
        .cast("int")
        .alias("csat_pos"),
        (rounded_ratio(rating_sum_tenths, "rated", 0, HALF_TO_EVEN) / 10).alias(
            "avg_score"
        ),
        rounded_percent("within_sla", "replied", 0, HALF_TO_EVEN)
        .cast("int")
        .alias("frt_pct"),
        rounded_ratio("median", micros_per_minute, 1, HALF_TO_EVEN).alias("med_frt"),
    )


def build_team_weeks(facts: DataFrame, undefined_as_zero: bool = True) -> DataFrame:
    """Build the team's labelled weekly series, numbered from the oldest week."""
    metrics = _figures(facts, ["week_start"])
    weeks = metrics.select(
        "week_start",
        series.position("week_start"),
        labels.week_label(),
        *metrics.columns[1:],
    )
    return weeks.fillna(0) if undefined_as_zero else weeks


def agent_weeks(
    facts: DataFrame, roster: DataFrame, undefined_as_zero: bool = True
) -> DataFrame:
    """Return one row of metrics per roster agent and observed week.

    An inactive agent has 0 conversations and otherwise null metrics. An active agent's undefined rates are null,
    and their undefined score and median are 0 unless `undefined_as_zero` is false.
    """
    active = _figures(facts, ["week_start", "assignee_id"]).select(
        "week_start",
        col("assignee_id").alias("agent_id"),
        "conv",
        col("csat_pos").alias("csat"),
        col("avg_score").alias("score"),
        "frt_pct",
        col("med_frt").alias("frt_med"),
    )
    if undefined_as_zero:
        active = active.fillna(0, ["score", "frt_med"])
    return series.densify_weeks(
        active, roster.select("agent_id", "agent_name"), "agent_id"
    ).fillna(0, ["conv"])


def count_stars(conversations: DataFrame) -> DataFrame:
    """Count the ratings equal to 1, 2, 3, 4 and 5 per observed week, as the array column `stars`."""
    star_counts = [count_if(col("csat_rating") == stars) for stars in STARS]
    return (
        filter_reportable(conversations)
        .groupBy("week_start")
        .agg(array(*star_counts).alias("stars"))
    )


def compute_star_shares(
    weekly_stars: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Return one row per week and star rating, with its share of the week's ratings and the positive share."""
    week_window = Window.partitionBy("week_start")
    total = F.sum("ratings").over(week_window)
    positive = F.sum(
        when(col("stars") >= targets.positive_rating, col("ratings"))
    ).over(week_window)
    return (
        weekly_stars.select("week_start", posexplode("stars").alias("index", "ratings"))
        .select("week_start", (col("index") + STARS.start).alias("stars"), "ratings")
        .withColumns(
            {
                "share_pct": percent("ratings", total),
                "positive_pct": percent(positive, total),
            }
        )
    )


def _build_weekdays(spark: SparkSession) -> DataFrame:
    return spark.range(0, 7, numPartitions=1).select(
        col("id").cast("int").alias("day_of_week")
    )


def _is_busiest() -> Column:
    return (col("conversations") > 0) & (
        col("conversations") == series.largest("conversations")
    )


def build_office_hours_heatmap(
    conversations: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Count conversations for every weekday and office hour, with intensity normalized to the busiest slot."""
    hours = sequence(lit(targets.first_office_hour), lit(targets.last_office_hour))
    slots = _build_weekdays(conversations.sparkSession).withColumn(
        "hour_of_day", explode(hours)
    )
    volumes = filter_reportable(conversations).groupBy(*slots.columns).count()
    grid = slots.join(volumes, slots.columns, "left").select(
        *slots.columns,
        labels.day_label("day_of_week", short=True),
        coalesce_zero("count").alias("conversations"),
    )
    intensity = try_divide("conversations", series.largest("conversations"))
    return grid.withColumns({"intensity": intensity, "is_peak": _is_busiest()})


def count_by_weekday(
    conversations: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Count conversations for all seven days of the week, inside and outside office hours."""
    in_office_hours = col("hour_of_day").between(
        targets.first_office_hour, targets.last_office_hour
    )
    volumes = (
        filter_reportable(conversations)
        .groupBy("day_of_week")
        .agg(
            count_if(in_office_hours).alias("inside"),
            count_if(~in_office_hours).alias("outside"),
        )
    )
    days = _build_weekdays(conversations.sparkSession).join(
        volumes, "day_of_week", "left"
    )
    return days.select(
        "day_of_week",
        labels.day_label("day_of_week", short=True),
        (col("day_of_week") >= 5).alias("is_weekend"),
        coalesce_zero("inside").alias("conversations"),
        coalesce_zero("outside").alias("other_hours"),
    ).withColumn("is_busiest", _is_busiest())


@job
def dashboard_facts(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the dashboard's fact table, with exact response times, fractional ratings and tag lists."""
    return load_facts(HelpDesk(spark, data_dir), targets)


@job
def dashboard_team_weeks(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the dashboard's weekly series of team volume, satisfaction and response metrics."""
    return build_team_weeks(dashboard_facts(spark, data_dir, targets))


@job
def dashboard_agent_weeks(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute weekly metrics per agent, with nulls for inactive weeks so they do not read as poor performance."""
    desk = HelpDesk(spark, data_dir)
    return agent_weeks(load_facts(desk, targets), desk.roster)


@job
def rating_distribution(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute the weekly distribution of ratings from one to five stars."""
    return compute_star_shares(
        count_stars(load_conversations(HelpDesk(spark, data_dir))), targets
    )


@job
def office_hours_heatmap(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the full grid of weekdays and office hours, with each slot's intensity and a peak flag."""
    return build_office_hours_heatmap(
        load_conversations(HelpDesk(spark, data_dir)), targets
    )


@job
def weekday_volume(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute team volume per weekday, inside and outside office hours, and flag the busiest day."""
    return count_by_weekday(load_conversations(HelpDesk(spark, data_dir)), targets)
