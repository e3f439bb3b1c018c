"""Weekly meeting reports: KPI cards, status colours, week-over-week changes and alerts.

All rules are evaluated on the dashboard's rounded metrics, so a status always agrees with the displayed value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions.columns import is_true
from deskpulse.functions.labels import status_colour
from deskpulse.functions.ratios import HALF_TO_EVEN, percent, rounded_percent
from deskpulse.operators import series
from deskpulse.plans.dashboard import dashboard_agent_weeks, dashboard_team_weeks
from deskpulse.targets import DEFAULTS, Targets

TREND_WEEKS = 8
AGENT_METRICS = ["conv", "csat", "score", "frt_pct", "frt_med"]
TEAM_METRICS = ["csat_pos", "avg_score", "frt_pct", "med_frt", "rating_pct"]
LOWER_IS_BETTER = ["frt_med", "med_frt"]


def with_volume_change(team_weeks: DataFrame) -> DataFrame:
    """Add the absolute and relative change in volume since the previous observed week."""
    previous_volume = series.lag_week("conv")
    delta = col("conv") - previous_volume
    return team_weeks.withColumns(
        {"volume_delta": delta, "volume_change_pct": percent(delta, previous_volume)}
    )


def build_kpi_cards(team_weeks: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Build the KPI cards for each week."""
    rating_pct = percent("rated", "conv")
    return with_volume_change(team_weeks).select(
        "week_start",
        "conv",
        "prio",
        "rated",
        "csat_pos",
        "frt_pct",
        "avg_score",
        "volume_delta",
        "volume_change_pct",
        rating_pct.alias("rating_pct"),
        (rating_pct < targets.low_rating_rate_pct).alias("low_rating_rate"),
        status_colour("csat_pos", targets.csat_band).alias("csat_band"),
        status_colour("frt_pct", targets.sla_band).alias("sla_band"),
        status_colour("avg_score", targets.score_band).alias("score_band"),
        (col("week_start") == series.largest("week_start")).alias("is_latest"),
    )


def _triggered_rules(**rules: Column) -> Column:
    """Map each triggered rule's name to its metric value. Each rule must evaluate to null unless triggered."""
    rule_values = map_from_arrays(
        lit(list(rules)), array(*(rule.cast("double") for rule in rules.values()))
    )
    return map_filter(rule_values, lambda _rule, value: value.isNotNull())


def find_insights(team_weeks: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Return one row per week and triggered insight rule. Weeks that trigger no rule are omitted."""
    volume_change = col("volume_change_pct")
    csat = col("csat_pos")
    sla = col("frt_pct")
    insights = _triggered_rules(
        volume_up=when(volume_change > targets.volume_rise_pct, volume_change),
        csat_high=when(csat >= targets.csat_high_pct, csat),
        csat_low=when(csat < targets.csat_low_pct, csat),
        sla_low=when(sla < targets.sla_low_pct, sla),
    )
    level = when(col("rule") == "csat_high", "praise").otherwise("alert")
    exploded = with_volume_change(team_weeks).select(
        "week_start", explode(insights).alias("rule", "value")
    )
    return exploded.select("week_start", "rule", level.alias("level"), "value")


def find_missed_targets(
    team_weeks: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Return one row per week and missed target, or a single `all_clear` row for a week that misses none."""
    csat = col("csat_pos")
    sla = col("frt_pct")
    median_frt = col("med_frt")
    priority_count = col("prio")
    missed_targets = _triggered_rules(
        csat_below_target=when(csat < targets.csat_goal_pct, csat),
        sla_below_target=when(sla < targets.sla_goal_pct, sla),
        slow_median=when(median_frt > targets.slow_median_minutes, median_frt),
        many_priority=when(priority_count > targets.many_priority, priority_count),
    )
    exploded = team_weeks.select(
        "week_start", explode_outer(missed_targets).alias("rule", "value")
    )
    return exploded.fillna({"rule": "all_clear"})


def build_trailing_weeks(
    team_weeks: DataFrame, targets: Targets = DEFAULTS, length: int = TREND_WEEKS
) -> DataFrame:
    """Build the trend chart points for the trailing `length` observed weeks ending at each `selected_week`."""
    volume_increased = col("conv") > series.lag_week("conv")
    csat_decreased = col("csat_pos") < series.lag_week("csat_pos")
    end_weeks = collect_list("week_start").over(
        series.weekly_window().rowsBetween(Window.currentRow, length - 1)
    )
    points = team_weeks.withColumns(
        {
            "under_strain": is_true(volume_increased & csat_decreased),
            "charts": end_weeks,
        }
    )
    return points.select(
        "*", posexplode("charts").alias("weeks_back", "selected_week")
    ).select(
        "selected_week",
        "week_start",
        "weeks_back",
        "conv",
        "csat_pos",
        "med_frt",
        (col("csat_pos") >= targets.csat_goal_pct).alias("csat_on_target"),
        (col("med_frt") <= targets.median_goal_minutes).alias("frt_on_target"),
        "under_strain",
    )


def _trend() -> Column:
    improvement = when(col("metric").isin(LOWER_IS_BETTER), -col("delta")).otherwise(
        col("delta")
    )
    return (
        when(improvement > 0, "better")
        .when(improvement < 0, "worse")
        .when(improvement == 0, "stable")
    )


def compare_team_weeks(team_weeks: DataFrame) -> DataFrame:
    """Return one row per week and metric, compared with the previous observed week."""
    metrics = team_weeks.withColumn(
        "rating_pct", rounded_percent("rated", "conv", 1, HALF_TO_EVEN)
    )
    return (
        metrics.unpivot("week_start", TEAM_METRICS, "metric", "value")
        .withColumn("previous_week", series.lag_week("week_start", "metric"))
        .withColumn("previous", series.lag_week("value", "metric"))
        .withColumn("delta", F.round(col("value") - col("previous"), 1))
        .withColumn("trend", _trend())
    )


def compare_agent_weeks(agent_weeks: DataFrame) -> DataFrame:
    """Return the week-over-week change per week, agent and metric. Idle weeks have a null delta and trend."""
    metrics = agent_weeks.withColumn("is_active", col("conv") > 0).unpivot(
        ["week_start", "agent_id", "is_active"], AGENT_METRICS, "metric", "value"
    )
    return (
        metrics.withColumn("previous", series.lag_week("value", "agent_id", "metric"))
        .withColumn(
            "delta", when(col("is_active"), F.round(col("value") - col("previous"), 1))
        )
        .withColumn("trend", _trend())
        .drop("is_active")
    )


def grade_agent_weeks(agent_weeks: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Assign status colours to each agent's weekly CSAT, SLA compliance and median first response time."""
    return agent_weeks.select(
        "week_start",
        "agent_id",
        "agent_name",
        "csat",
        "frt_pct",
        "frt_med",
        status_colour("csat", targets.csat_band).alias("csat_band"),
        status_colour("frt_pct", targets.sla_band).alias("sla_band"),
        status_colour("frt_med", targets.median_band).alias("frt_band"),
        (col("conv") == 0).alias("is_idle"),
    )


@job
def team_scorecard(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build weekly KPI cards with the volume change, status colours and a low rating rate flag."""
    return build_kpi_cards(dashboard_team_weeks(spark, data_dir, targets), targets)


@job
def weekly_insights(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report weekly insights: rising volume, high or low CSAT and low SLA compliance."""
    return find_insights(dashboard_team_weeks(spark, data_dir, targets), targets)


@job
def attention_alerts(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """List the missed targets for each weekly meeting, or an all-clear if there are none."""
    return find_missed_targets(dashboard_team_weeks(spark, data_dir, targets), targets)


@job
def trailing_week_trends(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Build the eight-week trend chart data, flagging weeks in which volume rose while CSAT fell."""
    return build_trailing_weeks(dashboard_team_weeks(spark, data_dir, targets), targets)


@job
def team_week_changes(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report week-over-week changes in the team's CSAT, rating rate and response metrics."""
    return compare_team_weeks(dashboard_team_weeks(spark, data_dir, targets))


@job
def agent_week_changes(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report week-over-week changes in each agent's metrics."""
    return compare_agent_weeks(dashboard_agent_weeks(spark, data_dir, targets))


@job
def agent_metric_bands(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Grade each agent's weekly metrics as green, amber or red."""
    return grade_agent_weeks(dashboard_agent_weeks(spark, data_dir, targets), targets)
