"""Test repeated-substring removal against a brute-force count of all sliding windows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from deskpulse.llm.arrays import lengths_to_offsets
from deskpulse.llm.bwt import (
    RunLengthBwt,
    compute_lcp_array,
    find_repeated_ranges,
    build_suffix_array,
)
from deskpulse.llm.queries import repeated_passages
from deskpulse.llm.repeats import remove_repeats
from deskpulse.llm.segments import split_segments
from tests.checks import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_prose,
    load_sample_texts,
)

SMALL_TEXTS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes)


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        kept_bytes = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", repeat_mask)
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], kept_bytes


@settings(deadline=None, database=None)
@given(SMALL_TEXTS, st.integers(1, 40))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    rotations = [(text * 42)[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip(rotations, rotations[1:], strict=False)
    ]
    assert compute_lcp_array(RunLengthBwt(data[suffix_array - 1]), limit).tolist() == [
        0,
        *expected,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(SMALL_TEXTS, st.integers(1, 2)), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_repeated_windows_do_not_cross_segment_boundaries(segments, length):
    texts, copy_counts = zip(*segments, strict=True)
    counts = Counter(
        window
        for text, num_copies in segments
        for window in sliding_windows(text, length) * num_copies
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    ranges = zip(
        *find_repeated_ranges(data, offsets, np.array(copy_counts), length), strict=True
    )
    assert [
        (row, pos)
        for row, start, end in ranges
        for pos in range(start, end - length + 1)
    ] == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos, window in enumerate(sliding_windows(text, length))
        if counts[window] > 1
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_TEXTS | st.just(b""), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    length = anchor_bytes + extra_bytes
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    segments = zip(
        *split_segments(np.frombuffer(data, np.uint8), offsets, length, anchor_bytes),
        strict=True,
    )
    actual = [
        (row, window, anchor)
        for row, start, size, anchor in segments
        for window in sliding_windows(data[start : start + size], length)
    ]
    expected = [
        (row, window)
        for row, text in enumerate(texts)
        for window in sliding_windows(text, length)
    ]
    assert [entry[:2] for entry in actual] == expected
    assert len({entry[1:] for entry in actual}) == len({entry[1] for entry in actual})


@pytest.mark.parametrize("max_anchor_bytes", [1 << 20, 300], ids=["calm", "crowded"])
def test_handles_edge_case_rows(spark, max_anchor_bytes):
    passage = make_prose(0, 30)
    base_text = make_prose(1, 300)
    rows = [
        (n, f"{make_prose(n, 20)}{n}{passage}{n}{make_prose(-n - 500, 9)}")
        for n in range(10, 60)
    ]
    rows += [(100 + n, make_near_duplicate(base_text, n, 8)) for n in range(5)]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, make_prose(2, 50)),
        (None, passage),
        (5, "ab" * 40_000),
    ]
    rows += [
        (6, make_prose(3, 40)),
        (6, make_prose(3, 40)),
        (6, make_prose(4, 40)),
        (7, make_prose(5, 30_000) + passage),
    ]
    rows += [(8, "x" * 60), (9, "y" * 61), (200, "z" * 59), (201, "z" * 59)]
    result = remove_repeats(
        documents(spark, rows, "key bytes row removed start"), 60, max_anchor_bytes
    ).collect()

    expected = zip(rows, brute_force([text for _, text in rows], 60), strict=True)
    assert_rows_equal(
        [
            (row.doc_id, [tuple(span) for span in row.removed], row.kept, row.key)
            for row in result
        ],
        [
            (doc_id, spans, kept_bytes, "extra")
            for (doc_id, _), (spans, kept_bytes) in expected
        ],
    )
    assert [row.text for row in result if row.doc_id == 1] == [None]


def test_preserves_partially_repeated_multibyte_characters(spark):
    # In UTF-8, é and © share their last byte; ü and ö share their first byte.
    result_df = remove_repeats(
        documents(spark, [(1, "aé0123456789üb"), (2, "c©0123456789öd")]), 8
    ).orderBy("doc_id")
    assert [(row.text, row.kept) for row in result_df.collect()] == [
        ("aéüb", b"a\xc3\xbcb"),
        ("c©öd", b"c\xc2\xb6d"),
    ]


def test_null_id_rows_keep_separate_spans_on_hash_collision(spark):
    texts_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("copied"), F.max("text").alias("single")
    )
    _, duplicate_text, unique_text = hash_groups_df.filter("copied != single").first()
    result_df = remove_repeats(
        documents(
            spark, [(None, duplicate_text), (None, unique_text), (1, duplicate_text)]
        ),
        60,
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(None, ""), (None, unique_text), (1, "")]
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(*load_sample_texts(spark, sample_dir), strict=True)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force(texts, 400), strict=True
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
