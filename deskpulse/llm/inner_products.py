"""Exact top-k maximum inner product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product" (2015). A query's
current k-th best score, divided by its norm and a bucket's maximum norm, is the cosine threshold for that bucket. If
the threshold exceeds 1, the bucket is skipped. Close to 1, few directions qualify, and a range search on sorted
coordinates finds them. Otherwise, inner products are computed for all vectors with a large enough norm.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
)
from pyspark.sql.types import IntegralType

from deskpulse.functions.columns import integer_divide
from deskpulse.llm.arrays import lengths_to_row_indices, concat_ranges
from deskpulse.llm.prefix_sums import with_positions
from deskpulse.llm.runtime import limit_arrow_batch_size, scratch, stored
from deskpulse.llm.vectors import (
    TILE_COMPONENTS,
    top_k_per_query,
    get_count_and_dimension,
    to_matrix,
    build_result_table,
    search_zones,
    filter_valid_vectors,
)

# Prune by coordinates above this local cosine threshold, and by norm otherwise.
COORDINATE_THRESHOLD = 0.9

_FOCUS_COORDINATES = 4
_LEAST_BUCKET_ROWS = 32
_BUCKET_ROWS = 1024
_BUCKET_LENGTH_RATIO = 0.9
_QUERY_BATCH_SIZE = 512
_ZONE_MARKS = 1024

# Relative tolerance applied to every bound, so that rounding errors cannot prune a tie.
_TOLERANCE = 1e-7


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Scores are 64-bit integers if both hold integers, otherwise doubles.
    Ties are broken by the smaller id, and a query with fewer than `k` candidates returns all of them.

    Vectors are sorted by norm and partitioned into zones. The largest-norm vectors give each query an initial score
    threshold, and the query probes only the zones whose norms are large enough to reach it.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Duplicate ids are deduplicated
    by keeping the smallest vector. Lower-dimensional vectors are zero-padded. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")

    with scratch(spark) as store:
        queries, vectors = store(filter_valid_vectors(queries)), store(
            filter_valid_vectors(vectors)
        )
        num_vectors, dim = get_count_and_dimension(vectors, queries)
        tile_rows = max(TILE_COMPONENTS // dim, 1)
        zone_rows = min(
            tile_rows,
            max(
                _BUCKET_ROWS,
                math.ceil(num_vectors / spark.sparkContext.defaultParallelism),
            ),
        )

        norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
        sort_keys = desc("length"), "vec_id"
        with_norms = vectors.withColumns({"length": norm, "one": lit(1)})
        ranked = with_positions(
            with_norms.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            "one",
            store,
        )
        zoned = ranked.select(
            integer_divide(col("position"), zone_rows).alias("zone"),
            "vec_id",
            "embedding",
        )
        bounded_queries = store(
            _with_search_bounds(
                queries, ranked, k, dim, zone_rows, math.ceil(num_vectors / zone_rows)
            )
        )
        probes = bounded_queries.withColumn(
            "zone", explode(sequence(lit(0), "last_zone"))
        )

        def search_zone(zone: pa.Table, zone_probes: pa.Table) -> pa.Table:
            ids = zone["vec_id"].to_numpy()
            zone_vectors = to_matrix(zone["embedding"], dim, dtype)
            results = []
            for batch in zone_probes.to_batches(_QUERY_BATCH_SIZE):
                query_ids = batch["query_id"].to_numpy()
                query_matrix = to_matrix(batch["query"], dim, dtype)
                excluded_ids = query_ids if skip_own_id else None
                rows, match_ids, scores = search_buckets(
                    query_matrix,
                    batch["floor"].to_numpy(),
                    zone_vectors,
                    ids,
                    k,
                    excluded_ids,
                )
                results.append((query_ids[rows], match_ids, scores))
            return build_result_table(results, dtype)

        candidates = search_zones(
            zoned, probes, search_zone, score_type, tile_rows, store
        )
        return stored(top_k_per_query(candidates, k, desc("score")))


def _with_search_bounds(
    queries: DataFrame,
    ranked: DataFrame,
    k: int,
    dim: int,
    zone_rows: int,
    num_zones: int,
) -> DataFrame:
    """Add `floor`, a lower bound on each query's k-th best score, and `last_zone`, the last zone that can reach it."""
    stride = max(math.ceil(num_zones / _ZONE_MARKS), 1)
    seed_vectors = to_matrix(
        ranked.filter(col("position") < max(_BUCKET_ROWS, k + 1)).toArrow()[
            "embedding"
        ],
        dim,
    )
    boundary_norms = (
        ranked.filter(col("position") % (stride * zone_rows) == 0)
        .select("length")
        .toArrow()["length"]
    )
    negated_norms = np.sort(-boundary_norms.to_numpy())

    @arrow_udf("floor double, last_zone long")
    def compute_bounds(embeddings: pa.Array) -> pa.Array:
        query_matrix = to_matrix(embeddings, dim)
        min_scores = np.full(len(query_matrix), -np.inf)
        query_norms = np.linalg.norm(query_matrix, axis=1)
        # Use the (k + 1)-th best score, since one of the seed vectors may be the query itself.
        for start in range(
            0, len(query_matrix) if len(seed_vectors) > k else 0, _QUERY_BATCH_SIZE
        ):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            min_scores[batch] = np.partition(
                query_matrix[batch] @ seed_vectors.T, -k - 1
            )[:, -k - 1]
        min_scores -= _TOLERANCE * query_norms * np.abs(negated_norms).max(initial=0)
        min_norms = np.divide(
            min_scores,
            query_norms,
            out=np.zeros(len(query_matrix)),
            where=min_scores > 0,
        )
        last_zones = (
            np.minimum(
                np.searchsorted(negated_norms, -min_norms, "right") * stride, num_zones
            )
            - 1
        )
        return pa.StructArray.from_arrays(
            [min_scores, last_zones.clip(0)], ["floor", "last_zone"]
        )

    bounded_queries = queries.withColumn(
        "reach", compute_bounds.asNondeterministic()("embedding")
    )
    return bounded_queries.select(
        col("vec_id").alias("query_id"), col("embedding").alias("query"), "reach.*"
    )


def _iter_norm_buckets(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket, in descending order of norm."""
    order = np.argsort(-lengths, kind="stable")
    negated_norms, start = -lengths[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, "right"
            )
            - start
        )
        size = min(max(num_similar, _LEAST_BUCKET_ROWS), _BUCKET_ROWS)
        yield order[start : start + size]
        start += size


def _prune_by_norm(
    directions: np.ndarray, needed: np.ndarray, members: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose projection onto the query is at least `needed`, skipping norms too small to qualify."""
    num_eligible = np.searchsorted(-lengths, -needed.min(), "right")
    return np.nonzero(directions @ members[:num_eligible].T >= needed[:, None])


def _prune_by_coordinates(
    directions: np.ndarray, needed: np.ndarray, members: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs within the feasible range on each of the query's largest-magnitude coordinates.

    A vector's angle to an axis differs from the query's by at most the angle between the vector and the query.
    """
    unit_vectors = members / np.where(lengths > 0, lengths, 1)[:, None]
    focus_axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(directions, focus_axes, 1).clip(-1, 1))
    max_angles = np.arccos((needed / lengths[0]).clip(-1, 1))[:, None]
    lower_bounds = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper_bounds = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    pairs = []
    for axis in np.unique(focus_axes[:, 0]):
        query_rows = np.flatnonzero(focus_axes[:, 0] == axis)
        order = np.argsort(unit_vectors[:, axis])
        starts = np.searchsorted(unit_vectors[order, axis], lower_bounds[query_rows, 0])
        counts = (
            np.searchsorted(
                unit_vectors[order, axis], upper_bounds[query_rows, 0], "right"
            )
            - starts
        )
        pairs.append(
            (
                query_rows[lengths_to_row_indices(counts)],
                order[concat_ranges(starts, counts)],
            )
        )
    rows, columns = np.concatenate(pairs, axis=1)
    values = unit_vectors[columns[:, None], focus_axes[rows]]
    feasible = ((values >= lower_bounds[rows]) & (values <= upper_bounds[rows])).all(
        axis=1
    ) & (lengths[columns] >= needed[rows])
    return rows[feasible], columns[feasible]


def search_buckets(
    queries: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, id and score of each query's top `k` vectors. Scores below `min_scores` may be omitted."""
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    query_norms[query_norms == 0] = 1
    directions = queries / query_norms[:, None]
    min_scores = min_scores.copy()
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
    pair_batch_size = max(TILE_COMPONENTS // queries.shape[1], 1)

    for bucket in _iter_norm_buckets(norms):
        max_norm = norms[bucket[0]]
        min_projections = min_scores / query_norms - _TOLERANCE * max_norm
        feasible = min_projections <= max_norm
        use_coordinates = min_projections > COORDINATE_THRESHOLD * max_norm
        if not feasible.any():
            break
        candidates = [top_k]
        for prune, mask in (
            (_prune_by_norm, feasible & ~use_coordinates),
            (_prune_by_coordinates, feasible & use_coordinates),
        ):
            if not mask.any():
                continue
            rows, columns = prune(
                directions[mask],
                min_projections[mask],
                vectors[bucket].astype(float),
                norms[bucket],
            )
            rows = np.flatnonzero(mask)[rows]
            columns = bucket[columns]
            if excluded_ids is not None:
                is_allowed = ids[columns] != excluded_ids[rows]
                rows = rows[is_allowed]
                columns = columns[is_allowed]
            for start in range(0, len(rows), pair_batch_size):
                left = rows[start : start + pair_batch_size]
                right = columns[start : start + pair_batch_size]
                candidates.append(
                    (left, ids[right], (queries[left] * vectors[right]).sum(axis=1))
                )

        rows, match_ids, scores = (
            np.concatenate(arrays) for arrays in zip(*candidates, strict=True)
        )
        order = np.lexsort((match_ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[rank < k]
        kth_indices = order[rank == k - 1]
        top_k = rows[top_indices], match_ids[top_indices], scores[top_indices]
        min_scores[rows[kth_indices]] = np.maximum(
            min_scores[rows[kth_indices]], scores[kth_indices]
        )
    return top_k
