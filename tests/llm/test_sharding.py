"""Test shard assignment over a weighted hierarchical layout."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from deskpulse.llm.queries import shard_placement
from deskpulse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    get_shard_id,
    write_shards,
)
from tests.checks import assert_rows_equal, get_final_plan, settings
from tests.llm.corpora import documents, load_sample_texts

NUM_KEYS = 30_000


def moves(spark, old_layout, new_layout):
    pair_counts = (
        spark.range(NUM_KEYS)
        .groupBy(
            get_shard_id(col("id"), old_layout), get_shard_id(col("id"), new_layout)
        )
        .count()
        .collect()
    )
    return {
        (old_shard, new_shard): count
        for old_shard, new_shard, count in pair_counts
        if old_shard != new_shard
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(7, "east", "a", 1),
        Shard(8, "east", "a", 3),
        Shard(9, "east", "b", 2),
        Shard(3, "west", "a", 4),
    ]
    counts = (
        spark.range(NUM_KEYS)
        .groupBy(get_shard_id(col("id"), [*layout, Shard(4, "west", "a", 0)]))
        .count()
        .collect()
    )
    assert dict(counts) == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 10 for shard in layout}, rel=0.06
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    move_counts = moves(spark, build_uniform_layout(16), build_uniform_layout(17))
    assert {new_shard for _, new_shard in move_counts} == {16}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_increasing_weight_moves_rows_only_to_subtrees_that_gain_weight(spark):
    old_layout = build_uniform_layout(16)
    move_counts = moves(
        spark, old_layout, [replace(old_layout[0], weight=3), *old_layout[1:]]
    )
    assert move_counts
    for old_shard, new_shard in move_counts:
        assert (
            new_shard == 0
            if old_shard < 4
            else new_shard < 4 if old_shard < 8 else new_shard < 8
        )


def test_edge_case_rows_get_same_slots_after_repartitioning(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (-2, "x" * 1_000_000),
        *((n, "same") for n in range(2, 300)),
    ]
    df = documents(spark, rows, "shard range order row base count")
    sharded_rows = assign_shards(df, build_uniform_layout(3)).collect()
    assert Counter(
        (row.doc_id, row.text, row.range) for row in sharded_rows
    ) == Counter((*row, "extra") for row in rows)
    assert_contiguous_slots(sharded_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        repartitioned_df = assign_shards(
            df.repartition(5), build_uniform_layout(3)
        ).select("doc_id", "shard", "slot")
        assert_rows_equal(
            repartitioned_df,
            [(row.doc_id, row.shard, row.slot) for row in sharded_rows],
        )


def test_sharding_by_text_writes_duplicates_to_same_shard(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(n, f"text {n % 20}") for n in range(200)]),
        build_uniform_layout(4),
        key="text",
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=30)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert (
        len(written_rows) == 200
        and len({(row.text, row.shard) for row in written_rows}) == 20
    )
    assert_contiguous_slots(written_rows)


def test_handles_empty_input_and_rejects_zero_weight_layout(spark):
    assert assign_shards(documents(spark, []), build_uniform_layout(2)).collect() == []
    with pytest.raises(ValueError, match="needs some weight"):
        get_shard_id(col("id"), [Shard(0, "east", "a", 0)])


def test_assigns_shards_to_sample_documents(spark, sample_dir):
    sharded_df = shard_placement(spark, sample_dir)
    assert not any(
        keyword in get_final_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    texts = [
        (doc_id, text.encode()) for doc_id, text in load_sample_texts(spark, sample_dir)
    ]
    assert_rows_equal(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
