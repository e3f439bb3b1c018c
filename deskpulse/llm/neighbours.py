"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves" (2001). Spark
sorts the vectors along each curve by range partitioning. Each query scans a window around its own key on every curve;
the candidates are merged and ranked by exact distance.

The index stores each vector once, with its position on every curve. The curves are then searched in passes, each of
which materializes its top results. As a result, only one pass's copy of the vectors is on disk at a time, and losing
an executor means recomputing only part of one pass.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    xxhash64,
    zip_with,
)

from deskpulse.functions.columns import integer_divide
from deskpulse.llm.hilbert import HilbertCurve, fit_curves
from deskpulse.llm.prefix_sums import with_positions
from deskpulse.llm.runtime import Store, limit_arrow_batch_size, scratch, stored
from deskpulse.llm.vectors import (
    TILE_COMPONENTS,
    top_k_per_query,
    get_count_and_dimension,
    to_matrix,
    build_result_table,
    search_zones,
    filter_valid_vectors,
)
from deskpulse.operators.joins import broadcast_if_small

_log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 64


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    curves: int = 16,
    window: int | None = None,
    target_recall: float = 0.95,
    sample_vectors: int = 4096,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and Euclidean `score`.

    Both inputs need `vec_id` and `embedding`. Ties are broken by the smaller id, and a query with fewer than `k`
    candidates returns all of them. Every vector is indexed on every curve; only the curves' grids are fitted on a
    sample, of size `sample_vectors`.

    `window` is the number of vectors scanned on each side of a query on each curve. By default it is tuned by running
    a brute-force search for `sample_queries` queries and taking the smallest window that reaches `target_recall`.
    Clustered data gets a narrow window. Data without structure needs a wide one, as with any index.

    Rows with a null id, a null or zero vector, or null or non-finite components are dropped. Duplicate ids are
    deduplicated by keeping the smallest vector. Lower-dimensional vectors are zero-padded. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1 or curves < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k and curves must be positive, and target_recall above 0 and at most 1"
        )
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    with scratch(spark) as store:
        with scratch(spark) as temp_store:
            queries, vectors = (
                temp_store(filter_valid_vectors(_drop_zero_vectors(df)))
                for df in (queries, vectors)
            )
            num_vectors, dim = get_count_and_dimension(vectors, queries)
            if num_vectors == 0:
                return spark.createDataFrame(
                    [], "query_id long, rank int, vec_id long, score double"
                )
            fitted_curves = fit_curves(
                to_matrix(_sample_vectors(vectors, sample_vectors)["embedding"], dim),
                curves,
                seed,
            )
            curve_positions = _compute_curve_positions(
                queries, vectors, fitted_curves, dim, temp_store
            )
            queries = store(
                _with_curve_positions(queries, curve_positions.filter("is_vector = 0"))
            )
            vectors = store(
                _with_curve_positions(vectors, curve_positions.filter("is_vector = 1"))
            )

        if window is None:
            ground_truth = store(
                _brute_force_knn(
                    _sample_vectors(queries, sample_queries),
                    vectors,
                    k,
                    dim,
                    skip_own_id,
                )
            )
            window = _tune_window_size(ground_truth, queries, vectors, target_recall)
        windows = _build_search_windows(queries, max(window, k + 1), num_vectors)

        # Use the fewest curves per pass that still give every core a zone.
        curves_per_pass = math.ceil(
            spark.sparkContext.defaultParallelism
            * TILE_COMPONENTS
            / (num_vectors * dim)
        )
        pass_results = []
        for first_curve in range(0, curves, curves_per_pass):
            last_curve = min(first_curve + curves_per_pass, curves) - 1
            position = explode(
                F.slice("positions", first_curve + 1, last_curve - first_curve + 1)
            ).alias("position")
            entries = vectors.select("vec_id", "embedding", position)
            probes = windows.filter(col("curve").between(first_curve, last_curve))
            pass_results.append(
                store(_search_windows(entries, probes, k, dim, skip_own_id, store))
            )
        return stored(
            top_k_per_query(reduce(DataFrame.union, pass_results), k, asc("score"))
        )


def _drop_zero_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter(exists("embedding", lambda x: x != 0))


def _sample_vectors(rows: DataFrame, size: int) -> pa.Table:
    return (
        rows.select("vec_id", "embedding")
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(size)
        .toArrow()
    )


def _compute_curve_positions(
    queries: DataFrame,
    vectors: DataFrame,
    curves: list[HilbertCurve],
    dim: int,
    store: Store,
) -> DataFrame:
    """Sort vectors and queries by curve and Hilbert key. `position` is the number of vectors before an entry.

    A query sorts before all vectors with the same key, so the duplicates that win the tie-break are always next to it.
    """

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["embedding"], dim)
            id_columns = batch.select(["vec_id", "is_vector"])
            for curve_index, curve in enumerate(curves):
                curve_batch = id_columns.append_column(
                    "curve", pa.array(np.full(len(batch), curve_index, np.int32))
                )
                yield curve_batch.append_column("key", pa.array(curve.keys(points)))

    combined = vectors.withColumn("is_vector", lit(1)).union(
        queries.withColumn("is_vector", lit(0))
    )
    sort_keys = "curve", "key", "is_vector", "vec_id"
    with scratch(vectors.sparkSession) as temp_store:
        entries = temp_store(
            combined.mapInArrow(
                compute_keys, "vec_id long, is_vector int, curve int, key long"
            )
        )
        sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return with_positions(
            sorted_entries.select("vec_id", "is_vector"), "is_vector", store
        )


def _with_curve_positions(rows: DataFrame, curve_positions: DataFrame) -> DataFrame:
    """Add `positions`, one per curve. Numbering continues across curves, so sorting puts them in curve order."""
    positions = sort_array(collect_list("position")).alias("positions")
    return rows.join(
        curve_positions.repartition("vec_id").groupBy("vec_id").agg(positions), "vec_id"
    )


def _build_search_windows(
    queries: DataFrame, window: int, num_vectors: int
) -> DataFrame:
    """Return the position range [`low`, `high`) that each query scans on each `curve` of `num_vectors` vectors."""
    probes = queries.selectExpr(
        "vec_id AS query_id",
        "embedding AS query",
        "posexplode(positions) AS (curve, centre)",
    )
    curve_start = col("curve").cast("long") * num_vectors
    centre = col("centre")
    bounds = {
        "low": greatest(centre - window, curve_start),
        "high": least(centre + window, curve_start + num_vectors),
    }
    return probes.withColumns(bounds).drop("centre")


def _search_windows(
    entries: DataFrame,
    windows: DataFrame,
    k: int,
    dim: int,
    skip_own_id: bool,
    store: Store,
) -> DataFrame:
    """Partition the curves into zones, search the zones each window overlaps, and keep each query's `k` nearest."""

    def search_zone(zone: pa.Table, zone_probes: pa.Table) -> pa.Table:
        zone, zone_probes = zone.sort_by("position"), zone_probes.sort_by("low")
        bounds = [
            np.searchsorted(zone["position"].to_numpy(), zone_probes[bound].to_numpy())
            for bound in ("low", "high")
        ]
        query_arrays = zone_probes["query_id"].to_numpy(), to_matrix(
            zone_probes["query"], dim
        )
        return _find_k_nearest(
            *query_arrays,
            *bounds,
            zone["vec_id"].to_numpy(),
            to_matrix(zone["embedding"], dim),
            k,
            skip_own_id,
        )

    zone_rows = max(TILE_COMPONENTS // dim, 1)
    overlapping_zones = sequence(
        integer_divide(col("low"), zone_rows),
        integer_divide(col("high") - 1, zone_rows),
    )
    zoned = entries.withColumn("zone", integer_divide(col("position"), zone_rows))
    candidates = search_zones(
        zoned,
        windows.withColumn("zone", explode(overlapping_zones)),
        search_zone,
        "double",
        zone_rows,
        store,
    )
    return top_k_per_query(candidates, k, asc("score"))


def _brute_force_knn(
    queries: pa.Table, vectors: DataFrame, k: int, dim: int, skip_own_id: bool
) -> DataFrame:
    """Compute the exact nearest neighbours of a small set of queries in a single scan."""
    query_arrays = queries["vec_id"].to_numpy(), to_matrix(queries["embedding"], dim)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [np.full(len(query_arrays[0]), bound) for bound in (0, len(batch))]
            vector_arrays = batch["vec_id"].to_numpy(), to_matrix(
                batch["embedding"], dim
            )
            yield from _find_k_nearest(
                *query_arrays, *bounds, *vector_arrays, k, skip_own_id
            ).to_batches()

    return top_k_per_query(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_batches, _NEIGHBOUR_SCHEMA
        ),
        k,
        asc("score"),
    )


def _tune_window_size(
    ground_truth: DataFrame, queries: DataFrame, vectors: DataFrame, recall: float
) -> int:
    """Return the smallest window covering a fraction `recall` of the sample's true neighbours on at least one curve."""
    centres = queries.selectExpr("vec_id AS query_id", "positions AS centres")
    pairs = centres.join(
        broadcast(ground_truth.select("query_id", "vec_id")), "query_id"
    )
    curve_gaps = zip_with(
        "positions",
        "centres",
        lambda pos, centre: greatest(pos - centre + 1, centre - pos),
    )
    gaps = sorted(
        gap
        for (gap,) in vectors.join(broadcast(pairs), "vec_id")
        .select(array_min(curve_gaps))
        .collect()
    )
    window = gaps[math.ceil(recall * len(gaps)) - 1] if gaps else 0
    _log.info(
        "A window of %d holds %d of %d true neighbours",
        window,
        sum(gap <= window for gap in gaps),
        len(gaps),
    )
    return window


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's `k` nearest neighbours within its window of `vectors`.

    A matrix product selects candidates, with a tolerance for rounding error. Their distances are then summed component
    by component, so that a pair gets the same score in every window.
    """
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    results = []
    max_squared_norm = squared_norms.max(initial=0)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scan_start = window_starts[batch].min()
        scan_end = window_ends[batch].max()
        approx_scores = (
            squared_norms[scan_start:scan_end]
            - 2 * queries[batch] @ vectors[scan_start:scan_end].T
        )
        for i, scores in enumerate(approx_scores, start):
            query_id = query_ids[i]
            query = queries[i]
            window_start = window_starts[i]
            scores = scores[window_start - scan_start : window_ends[i] - scan_start]
            cutoff = (
                np.partition(scores, k)[k] + 1e-9 * (max_squared_norm + query @ query)
                if len(scores) > k
                else np.inf
            )
            candidates = window_start + np.flatnonzero(~(scores > cutoff))
            if skip_own_id:
                candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(
                np.cumsum((vectors[candidates] - query) ** 2, axis=1)[:, -1]
            )
            top_indices = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[candidates[top_indices]],
                    distances[top_indices],
                )
            )
    return build_result_table(results)
