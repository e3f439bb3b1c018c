"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from deskpulse.llm import jaccard_join
from deskpulse.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from deskpulse.llm.queries import similar_documents
from tests.checks import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_prose,
    load_sample_texts,
)


def reference_shingle_sets(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles = (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
        if doc_id is not None:
            shingle_sets.setdefault(doc_id, set()).update(map(hash, shingles))
    return shingle_sets


def links_of(shingle_sets, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left and denominator * min(len(left), len(right)) >= numerator * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if denominator * overlap >= numerator * (len(left) + len(right) - overlap):
                yield left_id, right_id


def brute_force(rows, shingle_size, threshold):
    shingle_sets = reference_shingle_sets(rows, shingle_size)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in links_of(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def test_handles_edge_case_rows_transitive_matches_and_large_component(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SLICE", 20)
    base_text = make_prose(1, 200)
    passage = make_prose(2, 100)
    long_text = make_prose(3, 30_000)
    chain_words = make_prose(4, 400).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, " \n\t"),
        (5, "One TWO"),
        (6, "one\x0btwo\r\n"),
        (None, base_text),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "a\xa0b"),
        (10, "a b"),
        (11, "twice"),
        (11, "twice"),
        (12, "x"),
        (12, "y"),
    ]
    rows += [(-13, long_text), (14, make_near_duplicate(long_text, 0, 100))]
    rows += [(100 + n, make_near_duplicate(base_text, n, n % 9)) for n in range(150)]
    rows += [(300 + n, f"{passage} {make_prose(300 + n, n)}") for n in range(40)]
    rows += [(500 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)]
    result_df = similarity_classes(
        documents(spark, rows, "block size digest group component_id"), 5, 0.8
    )
    assert_rows_equal(result_df, brute_force(rows, 5, 0.8))


@pytest.mark.parametrize(("threshold", "orders"), [(0.6, 4), (0.75, 1), (1, 2)])
def test_dense_sets_with_ties_at_threshold(spark, threshold, orders):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(3, 9))))
        for n in range(300)
    ]
    assert_rows_equal(
        similarity_classes(documents(spark, rows), 1, threshold, orders),
        brute_force(rows, 1, threshold),
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    base_text = make_prose(1, 200)
    rows = [(n, make_near_duplicate(base_text, n, 1 + n % 5)) for n in range(60)] + [
        (60, None)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*rows, (61, rows[0][1].replace(" ", "\n"))])
    )
    shingle_sets = reference_shingle_sets(rows, 5)
    assert_rows_equal(
        [(*sorted(doc_ids), similarity) for *doc_ids, similarity in pairs_df.collect()],
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in links_of(shingle_sets, 0.8)
        ],
    )
    assert_rows_equal(members_df, [*((n, n) for n in range(61)), (61, 0)])


def test_deduplication_keeps_one_row_per_component(spark):
    base_text = make_prose(1, 200)
    rows = [
        (2, base_text),
        (2, base_text),
        (3, make_near_duplicate(base_text, 1, 1)),
        (4, make_prose(2, 50)),
        (5, None),
        (6, None),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (None, "no id"), (None, "another")], "row")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, "extra") for row in [rows[0], *rows[3:], (None, "another")]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        similarity_classes(documents(spark, rows)), [(1, 0, 1)] * len(rows)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    assert_rows_equal(
        similar_documents(spark, sample_dir),
        brute_force(load_sample_texts(spark, sample_dir), 4, 0.85),
    )
