"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    md5,
    nullif,
    spark_partition_id,
    when,
)

from deskpulse.functions import fields
from deskpulse.operators import ordered, series
from deskpulse.operators.components import connected_components
from deskpulse.operators.joins import flag_team, join_lookup, filter_by_keys
from deskpulse.operators.parsing import with_parsed
from deskpulse.operators.quantiles import summarize
from deskpulse.operators.spans import sessionize_spans
from deskpulse.operators.versions import latest
from deskpulse.plans.roster import create_roster
from tests.checks import assert_rows_equal, get_final_plan, settings
from tests.desks import at, make_party_json


def test_latest_version(spark):
    df = spark.createDataFrame(
        [
            ("late old version", at(9), 1, 1),
            ("late old version", at(5), 2, 2),
            ("tie", at(5), 3, 3),
            ("tie", at(5), 4, None),
            (None, at(5), 5, 5),
            (None, None, 6, 6),
        ],
        "id string, _sdc_extracted_at timestamp_ntz, _sdc_sequence long, value int",
    )
    assert_rows_equal(
        latest(df, ["id"], ["value"]),
        [("late old version", 1), ("tie", None), (None, 5)],
    )
    assert_rows_equal(latest(df, ["id"], ["value"], keep=col("value") > 1), [(None, 5)])


@pytest.mark.parametrize("hot_rows", [1, 100, 10_000])
def test_scan_matches_sequential_pass_per_key(spark, hot_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice([*"aaaaabc", None]), step, rng.choice([None, -4, 1, 9, step]))
        for step in range(400)
    ]
    rows.append(("alone", 0, None))
    expected = []
    for key, step, value in rows:
        key_rows = [row for row in rows if row[0] == key]
        prior_values = [
            number
            for _, other_step, number in key_rows
            if other_step < step and number is not None
        ]
        prior_steps = [other_step for _, other_step, _ in key_rows if other_step < step]
        next_step = min(
            (other_step for _, other_step, _ in key_rows if other_step > step),
            default=None,
        )
        min_max = (min(prior_values, default=None), max(prior_values, default=None))
        stats = (
            max(prior_steps, default=None),
            next_step,
            sum(prior_values),
            *min_max,
            len(prior_steps),
            len(key_rows),
        )
        expected.append((key, step, value, *stats))

    with settings(spark, {ordered.HOT_ROWS_SETTING: str(hot_rows)}):
        scanned_df = ordered.scan(
            spark.createDataFrame(rows, "key string, step int, value int"),
            ["key"],
            ["step"],
            before=ordered.previous("step"),
            after=ordered.lead_value("step"),
            sum=ordered.sum_before("value"),
            min=ordered.min_before("value"),
            max=ordered.max_before("value"),
            place=ordered.row_index(),
            size=ordered.total(lit(1)),
        )
        assert_rows_equal(scanned_df, expected)


def test_scan_splits_hot_key_with_identical_timestamps_across_partitions(spark):
    key = greatest(col("id") - 30_000, lit(0)).alias("key")
    df = spark.range(40_000).select("id", key, lit(0).alias("instant"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned_df = ordered.scan(
            df, ["key"], ["instant", "id"], place=ordered.row_index()
        )
        rows = scanned_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == (row.id if row.key == 0 else 0) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 10_000


@pytest.mark.parametrize("fine_grained", [False, True])
def test_quantiles_match_numpy(spark, fine_grained):
    rng = random.Random(4)
    sizes = (0, 1, 2, 11, 500)
    groups = {
        size: [rng.choice([-1.5, 7.0, rng.uniform(-9, 40)]) for _ in range(size)]
        for size in sizes
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    df = spark.createDataFrame(rows, "size int, value double")
    assert_rows_equal(
        summarize(
            df,
            ["size"],
            {"rows": count("*")},
            col("value"),
            quantiles,
            fine_grained=fine_grained,
        ),
        [
            (
                size,
                size + 1,
                *(
                    float(np.quantile(values, p)) if values else None
                    for p in quantiles.values()
                ),
            )
            for size, values in groups.items()
        ],
    )


def test_connected_components_of_long_chain_star_and_isolated_edges(spark):
    chain = [(i, i + 1) for i in range(-5000, 300)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (5000, 5001), (5001, 5000), (9000, 9000)],
        "source long, target long",
    )
    members = defaultdict(set)
    for vertex, component in connected_components(edges_df).collect():
        members[component].add(vertex)

    assert sorted(members.values(), key=min) == [
        set(range(-5000, 301)),
        set(range(1000, 1300)),
        {5000, 5001},
    ]
    assert all(component_id in vertices for component_id, vertices in members.items())


@pytest.mark.parametrize(
    ("bridge_exact_gap", "runs"), [(True, [0, 0, 0, 0, 1]), (False, [0, 0, 0, 1, 2])]
)
def test_sessionize_spans_splits_on_gaps(spark, bridge_exact_gap, runs):
    bounds = [(0, 100), (5, 6), (105, 110), (120, 120), (130.5, 140)]
    spans_df = spark.createDataFrame(
        [(at(a), at(b)) for a, b in bounds],
        "started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    sessionized_df = sessionize_spans(
        spans_df, [], 10, bridge_exact_gap=bridge_exact_gap
    )
    assert [row.run for row in sorted(sessionized_df.collect())] == runs


def test_members_appear_in_every_observed_week(spark):
    observed_df = spark.createDataFrame(
        [(1, "a", 5), (2, None, 9), (2, None, 8)], "week_start int, name string, n int"
    )
    members_df = spark.createDataFrame([("a",), ("b",)], "name string")
    expected = [(1, "a", 5), (1, "b", None), (2, "a", None), (2, "b", None)]
    assert_rows_equal(series.densify_weeks(observed_df, members_df, "name"), expected)


def test_roster_is_broadcast_only_when_small(spark):
    df = spark.range(3).toDF("assignee_id")
    small_df = create_roster(spark, {1: "Agent A"})
    large_df = spark.range(1, 2_000_000, 2).toDF("agent_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for roster_df in (small_df, large_df):
            flagged_df = flag_team(df, roster_df)
            assert ("BroadcastHashJoin" in get_final_plan(flagged_df)) == (
                roster_df is small_df
            )
            assert_rows_equal(flagged_df, [(0, False), (1, True), (2, False)])


def test_join_lookup_allows_aqe_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).when(col("id") > 10, col("id")).alias("key"),
        md5(col("id").cast("string")).alias("text"),
    )
    lookup_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        result_df = (
            join_lookup(df, lookup_df, "key")
            .groupBy("key")
            .agg(count("text"), F.max("count"), F.max("text"))
        )
        assert "skew=true" in get_final_plan(result_df)
        assert {tuple(row[:3]) for row in result_df.collect() if not row.key} == {
            (0, 20_000, 20_000),
            (None, 7, None),
        }


@pytest.mark.parametrize(
    ("max_broadcast", "broadcasts", "shuffles"), [(10, 1, 0), (3, 1, 1), (1, 0, 1)]
)
def test_filter_by_keys_respects_broadcast_limit(
    spark, max_broadcast, broadcasts, shuffles
):
    df = spark.range(100_000, 130_000).select(
        nullif("id", lit(100_000)).cast("string").alias("key")
    )
    keys = [("100001",), ("100002",), ("100002",), ("129999",), (None,)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_keys(
            df, spark.createDataFrame(keys, "key string"), max_broadcast
        )
        plan = get_final_plan(filtered_df)
    assert_rows_equal(filtered_df, set(keys))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (
        broadcasts,
        shuffles,
    )


@pytest.mark.parametrize("keys", [["b"], ["b", None], [None]])
def test_filter_by_keys_scans_for_null_keys_only_when_requested(spark, warehouse, keys):
    df = warehouse.replace(
        "rows", spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    )
    key_rows = [(key,) for key in keys]
    filtered_df = filter_by_keys(df, spark.createDataFrame(key_rows, "key string"))
    assert_rows_equal(filtered_df, key_rows)
    assert ("IsNull(key)" in get_final_plan(filtered_df)) == (None in keys)


def test_filters_do_not_reparse_columns(spark):
    df = spark.createDataFrame([(make_party_json("1", "user"),)], "author string")
    parsed_df = with_parsed(df, fields.author_type()).filter(
        col("author_type") != "bot"
    )
    assert get_final_plan(parsed_df).count("RLIKE") == 1
