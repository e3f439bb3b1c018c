"""Drivers of week-over-week changes in the team's rates.

The Kitagawa (1955) decomposition splits each change exactly into a rate effect (the change in each agent's or topic's
own rate) and a mix effect (the change in their share of cases).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.functions.columns import is_true, named
from deskpulse.functions.ratios import percent
from deskpulse.operators import series
from deskpulse.plans import default
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

_EPSILON = 1e-9
_LEVEL_KEYS = ["metric", "factor", "level"]


def count_cases(facts: DataFrame) -> DataFrame:
    """Count each metric's weekly `cases` and `hits` by agent and by topic. `facts` must have a `topic` column."""
    within_sla = col("sla_met") & (col("frt_seconds") > 0)
    outcomes = create_map(
        lit("sla"),
        when(col("has_reply"), is_true(within_sla)),
        lit("csat"),
        col("csat_positive"),
    )
    factor_levels = create_map(
        lit("agent"), col("agent_id").cast("string"), lit("topic"), col("topic")
    )
    return (
        default.get_dated_team_facts(facts)
        .select("*", explode(outcomes).alias("metric", "is_hit"))
        .filter(col("is_hit").isNotNull())
        .select("*", explode(factor_levels).alias("factor", "level"))
        .groupBy("week_start", *_LEVEL_KEYS)
        .agg(count("*").alias("cases"), count_if("is_hit").alias("hits"))
    )


def decompose_metric_changes(counts: DataFrame) -> DataFrame:
    """Compute each factor level's contribution to the change since the metric's previous week with cases."""
    counts = materialize(counts)
    weekly_groups = counts.filter(col("factor") == "agent").groupBy(
        "week_start", "metric"
    )
    totals = weekly_groups.agg(
        F.sum("cases").alias("cases"),
        percent(F.sum("hits"), F.sum("cases")).alias("rate"),
    )
    curr_week = struct("week_start", "cases", "rate")
    prev_week = series.lag_week(curr_week, "metric")
    next_week = lead(curr_week).over(series.weekly_window("metric"))
    # Each week appears in two comparisons. The broadcast stays small because it is bounded by the number of weeks.
    week_pairs = array(
        *(
            struct(prev.alias("then"), curr.alias("now"))
            for prev, curr in ((prev_week, curr_week), (curr_week, next_week))
        )
    )
    comparisons = totals.withColumn("both", week_pairs).select(
        "week_start", "metric", inline("both")
    )

    is_current_week = col("week_start") == col("now.week_start")
    agg_exprs = {
        prefix + name: F.sum(when(condition, col(name)).otherwise(0))
        for prefix, condition in (
            ("", is_current_week),
            ("previous_", ~is_current_week),
        )
        for name in ("cases", "hits")
    }
    paired_counts = (
        counts.join(broadcast(comparisons), ["week_start", "metric"])
        .filter(col("then").isNotNull() & col("now").isNotNull())
        .groupBy(*_LEVEL_KEYS, "then", "now")
        .agg(*named(agg_exprs))
    )

    share = col("cases") / col("now.cases")
    previous_share = col("previous_cases") / col("then.cases")
    rates = percent("hits", "cases"), percent("previous_hits", "previous_cases")
    rate = coalesce(*rates)
    previous_rate = coalesce(*reversed(rates))
    rate_diff_vs_team = (rate + previous_rate - col("now.rate") - col("then.rate")) / 2
    return paired_counts.select(
        "now.week_start",
        *_LEVEL_KEYS,
        col("then.week_start").alias("previous_week"),
        *agg_exprs,
        _zero_if_negligible(
            (rate - previous_rate) * (share + previous_share) / 2
        ).alias("rate_effect"),
        _zero_if_negligible((share - previous_share) * rate_diff_vs_team).alias(
            "mix_effect"
        ),
    )


def _zero_if_negligible(effect: Column) -> Column:
    return when(F.abs(effect) < _EPSILON, 0.0).otherwise(effect)


@job
def weekly_change_drivers(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Attribute weekly SLA and CSAT changes to agents and topics, split into rate and mix effects."""
    return decompose_metric_changes(
        count_cases(
            default.load_facts(HelpDesk(spark, data_dir), targets, fields.topic())
        )
    )
