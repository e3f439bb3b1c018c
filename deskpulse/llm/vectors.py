"""Shared vector search helpers: input validation, matrix conversion, tiled search and top-k merging."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from deskpulse.llm.arrays import ArrowColumn, combine_chunks
from deskpulse.llm.runtime import Store
from deskpulse.operators.joins import broadcast_if_small

# Approximate number of vector components on each side of a tile.
TILE_COMPONENTS = 1 << 20

Triples = tuple[np.ndarray, np.ndarray, np.ndarray]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(forall(vector, lambda x: (x > -np.inf) & (x < np.inf)), lit(False))


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `vec_id` and a finite `embedding`. Deduplicate by id, keeping the minimum vector."""
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite(col("embedding")))
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def get_count_and_dimension(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the maximum dimension across vectors and queries."""
    size = F.size("embedding").alias("size")
    sizes_df = vectors.select(size, lit(1).alias("n")).union(
        queries.select(size, lit(0))
    )
    count, dim = sizes_df.agg(F.sum("n"), F.max("size")).first()
    return count or 0, dim or 1


def to_matrix(column: ArrowColumn, dim: int, dtype: type = np.float64) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padding shorter ones to `dim`."""
    vectors = combine_chunks(column)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def build_result_table(
    batches: list[Triples], score_type: type = np.float64
) -> pa.Table:
    """Concatenate batches of (query ids, vector ids, scores) into one table."""
    dtypes = np.int64, np.int64, score_type
    columns = [
        np.concatenate([np.empty(0, dtype), *(batch[i] for batch in batches)])
        for i, dtype in enumerate(dtypes)
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def search_zones(
    vectors: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    probes_per_tile: int,
    store: Store,
) -> DataFrame:
    """Run `search` on the vectors and probes of each `zone`. The number of vectors per zone must be bounded.

    Zones without probes are not shuffled. Heavily probed zones are replicated to bound the number of probes per tile.
    """
    tile_counts = probes.groupBy("zone").agg(
        ceil(F.count("*") / probes_per_tile).alias("tiles")
    )
    tile_counts = broadcast_if_small(store(tile_counts))
    replicated_vectors = vectors.join(tile_counts, "zone").withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted_probes = probes.join(tile_counts, "zone").withColumn(
        "tile", pmod(xxhash64("query_id"), "tiles")
    )
    left, right = (
        df.drop("tiles").groupBy("zone", "tile")
        for df in (replicated_vectors, salted_probes)
    )
    return left.cogroup(right).applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(results: DataFrame, k: int, order: Column) -> DataFrame:
    """Return the top `k` distinct results per query by `order`, then id. Each task applies a local limit first."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return (
        results.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
