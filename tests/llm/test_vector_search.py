"""Test inner product and nearest neighbour search against a brute-force baseline."""

import math
from functools import partial
from itertools import product

import duckdb
import numpy as np
import pytest

from deskpulse.llm import inner_products, neighbours
from deskpulse.llm.hilbert import compute_hilbert_keys
from deskpulse.llm.inner_products import search_buckets, top_inner_products
from deskpulse.llm.neighbours import nearest_neighbours
from deskpulse.llm.queries import best_matches, close_embeddings, read_table
from deskpulse.sql_definitions import build_statement
from tests.checks import assert_rows_equal
from tests.llm.corpora import embeddings

INVALID_VECTORS = [
    (None, [1.0]),
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [1.0, -math.inf]),
]
CONFLICTING_COLUMNS = "zone tile position query_id score rank length key"


def brute_force(rows, query_ids, k, by_distance):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    for query_id in query_ids:
        (query,) = points[ids == query_id]
        scores = (
            np.linalg.norm(points - query, axis=1) if by_distance else points @ query
        )
        order = [
            idx
            for idx in np.lexsort((ids, scores if by_distance else -scores))
            if ids[idx] != query_id
        ]
        yield from (
            (query_id, rank, int(ids[idx]), scores[idx].item())
            for rank, idx in enumerate(order[:k], 1)
        )


def recall(results, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


def make_clustered_vectors(count, num_dims, spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, num_dims))
    return centres[rng.integers(20, size=count)] + spread * rng.normal(
        size=(count, num_dims)
    )


@pytest.mark.parametrize(
    "threshold", [-2, 0.9, 2], ids=["coordinates", "chosen", "lengths"]
)
@pytest.mark.parametrize("length_spread", [0, 1])
def test_pruning_strategies_match_brute_force(monkeypatch, threshold, length_spread):
    monkeypatch.setattr(inner_products, "COORDINATE_THRESHOLD", threshold)
    points = make_clustered_vectors(3000, 6, 0.1)
    norms = np.random.default_rng(1).lognormal(3, length_spread, (3000, 1))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True) * norms).astype(
        np.int64
    )
    ids = np.arange(3000)
    actual = search_buckets(points[:60], np.full(60, -np.inf), points, ids, 5, ids[:60])
    expected = brute_force(list(enumerate(points)), range(60), 5, by_distance=False)
    assert list(zip(*actual, strict=True)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_inner_products_across_tiles_with_invalid_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(inner_products, "TILE_COMPONENTS", 300)
    monkeypatch.setattr(inner_products, "_ZONE_MARKS", 7)
    points = np.round(
        make_clustered_vectors(1500, 3, 0.5)
        * np.random.default_rng(1).lognormal(1, 1, (1500, 1))
    )
    points[:500], points[500:510] = points[0], 0
    rows = list(enumerate(points.tolist()))
    vectors = embeddings(
        spark, [*rows, *INVALID_VECTORS, rows[7], (2000, [900.0])], CONFLICTING_COLUMNS
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 7 = 0 OR vec_id < 0"), vectors, 4
    )
    assert_rows_equal(
        actual,
        brute_force(
            [*rows, (2000, [900.0, 0, 0])], range(0, 1500, 7), 4, by_distance=False
        ),
    )


def test_inner_products_match_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_rows_equal(
        best_matches(spark, sample_dir),
        connection.sql(build_statement("best_matches")).fetchall(),
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = compute_hilbert_keys(cells.astype(np.uint8), bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_small_window_has_high_recall_on_clustered_data_regardless_of_pass_count(
    spark, monkeypatch
):
    rows = list(enumerate(make_clustered_vectors(3000, 8, 0.2).tolist()))
    vectors = embeddings(spark, rows)
    search = partial(
        nearest_neighbours,
        vectors.filter("vec_id < 50"),
        vectors,
        5,
        curves=6,
        window=30,
    )
    single_pass_rows = search().collect()
    monkeypatch.setattr(neighbours, "TILE_COMPONENTS", 4000)
    multi_pass_rows = search().collect()
    assert (
        recall(multi_pass_rows, brute_force(rows, range(50), 5, by_distance=True))
        >= 0.9
    )
    assert sorted(multi_pass_rows) == sorted(single_pass_rows)


def test_small_window_returns_lowest_ids_among_duplicate_vectors(spark):
    points = make_clustered_vectors(3000, 16, 0.2)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = embeddings(spark, rows)
    actual = nearest_neighbours(
        vectors.filter("vec_id % 300 = 0"), vectors, 5, curves=2, window=6
    )
    assert_rows_equal(
        actual, brute_force(rows, range(0, 3000, 300), 5, by_distance=True)
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_with_fewer_than_k_candidates(spark, search):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 2.0]), (3, [-1.0, 2.0]), (4, [1.0, 0.0])]
    zero_row = (5, [0.0, 0.0])
    vectors = embeddings(
        spark, [*rows, *INVALID_VECTORS, rows[0], zero_row], CONFLICTING_COLUMNS
    )
    by_distance = search is nearest_neighbours
    eligible_rows = rows if by_distance else [*rows, zero_row]
    assert_rows_equal(
        search(vectors, vectors, 10),
        brute_force(eligible_rows, dict(eligible_rows), 10, by_distance),
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_empty_queries_or_corpus_returns_no_rows(spark, search):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        search(non_empty_df, empty_df, 3).collect()
        == search(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_recall_and_distances_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = close_embeddings(spark, data_dir).collect()
    points = dict(rows)
    assert len(actual) == len(rows) // 10
    assert (
        recall(
            actual, brute_force(rows, range(0, len(rows), 100), 10, by_distance=True)
        )
        >= 0.9
    )
    assert all(
        row.score
        == pytest.approx(math.dist(points[row.query_id], points[row.vec_id]), 1e-14)
        for row in actual
    )
