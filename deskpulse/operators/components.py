"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
relabels every vertex with the lowest-hashing vertex among itself and its neighbours, then drops self-loops. This
removes a constant fraction of the vertices, so even a long chain needs only O(log n) iterations, each on a smaller
graph. No task ever holds a whole component or a whole neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from deskpulse.operators.joins import join_lookup
from deskpulse.shared_folder import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `vertex` in the edges (`source`, `target`) to its `component`, ignoring self-loops.

    Each component is labelled with one of its vertices. Labels are deterministic for a given set of edges.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize_as_table(_find_min_neighbours(edges, seed=len(mappings)))
        edges = _normalize_edges(
            renamed(renamed(edges, "source", mapping), "target", mapping)
        )
        mappings.append(mapping)

    components = edges.toDF("vertex", "component")
    for mapping in reversed(mappings):
        components = renamed(mapping, "component", components)
    return components


def renamed(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the vertices in `column` with their component labels, leaving unmatched vertices unchanged."""
    joined = join_lookup(df, components.toDF(column, "_new_name"), column)
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return materialize_as_table(
        edges.filter(col("source") != col("target")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("name"))
        for column in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("vertex"),
        least(*ranked_endpoints).alias("end"),
    )
    return candidates.groupBy("vertex").agg(F.min("end")["name"].alias("component"))
