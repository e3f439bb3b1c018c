"""Assign rows to shards by descending a weighted tree of regions, racks and shards, using only built-in Spark functions.

Each level uses weighted rendezvous hashing: every child is scored as `ln(u) / weight`, where `u` is a hash of the row's
key and the child's name, and the highest score is selected. This follows the straw buckets of Weil et al., "CRUSH"
(2006). Each child receives rows in proportion to its weight. Scores are independent of the other children, so rows
move only into or out of subtrees whose weight changes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from deskpulse.llm.runtime import get_shuffle_partitions

# Bound the broadcast size by capping the total hash ranges used to number slots. Each shard still gets at least one.
_MAX_RANGES = 1 << 17

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, node: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. Rack and region weights are the sums of their shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region and rows move only to the new shard. Otherwise rows
    move only into or within the last region.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def get_shard_id(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is hashed like any other key, and zero-weight shards receive no keys."""
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "A layout needs some weight, and a different number for each shard"
        )
    seed = xxhash64(key)

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, child["name"]), 11) + 1) / float(
            1 << 53
        )
        return struct(log(uniform) / child["weight"], child["node"].alias("node"))

    paths = [(shard.region, shard.rack, shard.number) for shard in active_shards]
    node, parent_ids = lit(0), {(): 0}
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = {}
        for path, shard in zip(paths, active_shards, strict=True):
            weights[path[:depth]] = weights.get(path[:depth], 0) + shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        children: list[list[dict]] = [[] for _ in parent_ids]
        for path, weight in weights.items():
            children[parent_ids[path[:-1]]].append(
                {"name": json.dumps(path), "weight": weight, "node": node_ids[path]}
            )
        level = from_json(lit(json.dumps(children)), _LEVEL_SCHEMA)
        node, parent_ids = (
            array_max(transform(level[node], score_child))["node"],
            node_ids,
        )
    return node


def assign_shards(
    rows: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    row_id: str = "doc_id",
) -> DataFrame:
    """Add or replace `shard`, determined only by `key`, and `slot`, a contiguous 0-based row number within the shard.

    Using the text as `key` colocates identical texts. Slots are ordered by a hash of `row_id`, which gives a
    pseudorandom row order. They are numbered per hash range so that no task has to sort an entire shard.

    Rows with null or duplicate ids are retained and get adjacent slots. Other columns pass through unchanged. Empty
    input returns an empty DataFrame.
    """
    target_ranges = min(8 * get_shuffle_partitions(rows.sparkSession), _MAX_RANGES // 2)
    range_bits = max(target_ranges // len(layout), 1).bit_length()
    sort_key = xxhash64(lit("slot"), row_id)
    sharded = rows.select(
        struct("*").alias("row"),
        get_shard_id(col(key), layout).alias("shard"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
        sort_key.alias("order"),
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    range_offsets = (
        sharded.groupBy("shard", "range")
        .count()
        .select("shard", "range", preceding_count.alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", col("row")[row_id])
    )
    numbered = sharded.withColumn("within", row_number).join(
        broadcast(range_offsets), ["shard", "range"]
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("base") + col("within") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard, with each file sorted by slot."""
    partitioned = df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
