"""Customer satisfaction (CSAT) adjusted for agent and topic mix.

Both methods first aggregate conversations to one row per topic with per-agent counts. Topic cardinality grows with
the data, so topics stay distributed. Only per-agent aggregates are collected, so roster size bounds driver memory use.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.functions.columns import coalesce_zero
from deskpulse.functions.ratios import percent
from deskpulse.operators.joins import join_lookup
from deskpulse.plans import current
from deskpulse.shared_folder import materialize
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

RAKING_ITERATIONS = 20
RIDGE_PENALTY = 10.0


def _constant_array(
    values: Sequence[float] | np.ndarray, element_type: str = "double"
) -> Column:
    """Build a constant array column. Unlike an array of literals, its generated code does not depend on the values."""
    return from_json(lit(str(np.asarray(values).tolist())), f"array<{element_type}>")


def _dot(left: Column | str, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _aggregate_by_topic(
    cell_totals: DataFrame, agent_ids: Sequence[int], *sum_columns: str
) -> DataFrame:
    """Sum `sum_columns` for each rated topic and add `ratings`, an array of rating counts in `agent_ids` order."""
    topic_agent_totals = cell_totals.groupBy("topic", "agent_id").agg(
        *(F.sum(name).alias(name) for name in ("rated", *sum_columns))
    )
    topics = topic_agent_totals.groupBy("topic").agg(
        map_from_entries(collect_list(struct("agent_id", "rated"))).alias("ratings"),
        *(F.sum(name).alias(name) for name in ("rated", *sum_columns)),
    )
    ordered_counts = transform(
        _constant_array(agent_ids, "long"),
        lambda agent_id: coalesce_zero(try_element_at("ratings", agent_id)),
    )
    return materialize(
        topics.filter(col("rated") > 0).withColumn("ratings", ordered_counts)
    )


def _sum_per_agent(topics: DataFrame, topic_value: Column) -> np.ndarray:
    """Sum `topic_value` across topics for each agent, weighted by the agent's rating count in each topic."""
    sums = (
        topics.withColumn("amount", topic_value)
        .select("amount", posexplode("ratings").alias("agent", "own"))
        .groupBy("agent")
        .agg(F.sum(col("amount") * col("own")))
    )
    return np.array([total for _agent, total in sorted(sums.collect())])


def _compute_gram_matrix(
    topics: DataFrame, weight: Column, num_agents: int
) -> np.ndarray:
    """Compute the weighted Gram matrix of `ratings`, which measures topic overlap between each pair of agents."""
    matrix_rows = (
        topics.select(
            weight.alias("weight"),
            "ratings",
            posexplode("ratings").alias("agent", "own"),
        )
        .filter(col("own") > 0)
        .groupBy("agent")
        .agg(
            Summarizer.sum(array_to_vector(col("ratings")), col("weight") * col("own"))
        )
    )
    return np.array(
        [row.toArray() for _agent, row in sorted(matrix_rows.collect())]
    ).reshape(num_agents, num_agents)


def rake_weekly(
    conversations: DataFrame,
    targets: Targets = DEFAULTS,
    num_iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Compute weekly CSAT with ratings weighted to match total conversation counts by agent and by topic.

    Raking (iterative proportional fitting) alternately rescales the weights by agent and by topic. Each weight is
    therefore an agent factor times a topic factor, and a topic factor needs only its own row and the agent factors.
    """
    cell_totals = materialize(
        conversations.groupBy("week_start", "agent_id", "topic").agg(
            count("*").alias("conversations"),
            count("rating").alias("rated"),
            count_if(col("rating") >= targets.positive_rating).alias("positive"),
        )
    )
    agents = cell_totals.groupBy("agent_id").agg(F.sum("conversations"), F.sum("rated"))
    volumes = {
        agent_id: volume
        for agent_id, volume, rating_count in sorted(agents.collect())
        if rating_count
    }
    topics = _aggregate_by_topic(cell_totals, list(volumes), "conversations")

    topic_factor = lit(1.0)
    agent_factors = _constant_array(np.ones(len(volumes)))
    for _ in range(num_iterations if volumes else 0):
        agent_factors = _constant_array(
            list(volumes.values()) / _sum_per_agent(topics, topic_factor)
        )
        topic_factor = col("conversations") / _dot("ratings", agent_factors)

    agent_factor = map_from_arrays(
        _constant_array(list(volumes), "long"), agent_factors
    )[col("agent_id")]
    weighted = join_lookup(
        cell_totals.filter(col("rated") > 0),
        topics.select("topic", topic_factor.alias("factor")),
        "topic",
    )
    weight = agent_factor * col("factor")
    return weighted.groupBy("week_start").agg(
        F.sum("rated").alias("rated"),
        F.sum(weight * col("rated")).alias("weight_sum"),
        percent(F.sum("positive"), F.sum("rated")).alias("positive_pct"),
        percent(F.sum(weight * col("positive")), F.sum(weight * col("rated"))).alias(
            "weighted_positive_pct"
        ),
    )


def fit_agent_topic_effects(
    conversations: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit rating = mean + agent effect + topic effect by ridge regression, and return the adjusted ratings.

    Given the agent effects, each topic effect has a closed form. Substituting it leaves one linear equation
    per agent, whose coefficients are sums over topics. That small system is solved exactly, without iterating.
    """
    cell_totals = materialize(
        conversations.filter(col("rating").between(1, 5))
        .groupBy("agent_id", "topic")
        .agg(count("*").alias("rated"), F.sum("rating").alias("points"))
    )
    agents = cell_totals.groupBy("agent_id").agg(
        F.sum("rated").alias("rated"), F.sum("points").alias("points")
    )
    agent_rows = sorted(agents.collect())
    agent_ids, rating_counts, rating_sums = (
        np.array([row[name] for row in agent_rows]) for name in agents.columns
    )
    global_mean = float(rating_sums.sum() / max(rating_counts.sum(), 1))

    topics = _aggregate_by_topic(cell_totals, agent_ids, "points")
    shrinkage = 1 / (col("rated") + penalty)
    residual_sum = col("points") - global_mean * col("rated")
    coefficient_matrix = np.diag(rating_counts + penalty) - _compute_gram_matrix(
        topics, shrinkage, len(agent_ids)
    )
    agent_effects = _constant_array(
        np.linalg.solve(
            coefficient_matrix,
            rating_sums
            - global_mean * rating_counts
            - _sum_per_agent(topics, shrinkage * residual_sum),
        )
    )

    def summarize_factor(
        levels: DataFrame, factor: str, level_col: str, effect: Column
    ) -> DataFrame:
        return levels.select(
            lit(factor).alias("factor"),
            col(level_col).cast("string").alias("level"),
            "rated",
            (col("points") / col("rated")).alias("avg_rating"),
            (global_mean + effect).alias("adjusted_rating"),
        )

    agent_effect = map_from_arrays(_constant_array(agent_ids, "long"), agent_effects)[
        col("agent_id")
    ]
    topic_effect = shrinkage * (residual_sum - _dot("ratings", agent_effects))
    return summarize_factor(agents, "agent", "agent_id", agent_effect).union(
        summarize_factor(topics, "topic", "topic", topic_effect)
    )


@job
def csat_nonresponse_weighting(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute weekly CSAT adjusted for nonresponse bias."""
    desk = HelpDesk(spark, data_dir)
    return rake_weekly(
        current.get_dated_team_conversations(desk, fields.rating(), fields.topic()),
        targets,
    )


@job
def agent_topic_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's mean rating adjusted for topic mix, and each topic's adjusted for agent mix."""
    return fit_agent_topic_effects(
        current.team_conversations(
            HelpDesk(spark, data_dir), fields.rating(), fields.topic()
        )
    )
