"""Compare sketch estimates with exact results, on inputs large enough to force approximation."""

import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    format_string,
    least,
    lit,
    when,
)

from deskpulse.analytics import sketches
from deskpulse.functions import times
from tests.checks import run_sql_definition
from tests.desks import MONDAY


def assert_ranks_are_close(estimates, responses):
    groups = defaultdict(list)
    for week, agent, seconds in sorted(responses, key=lambda response: response[2]):
        for key in product((week, None), (agent, None)):
            groups[key].append(seconds)
    assert sorted(map(repr, groups)) == sorted(
        repr((row.week_start, row.agent_id)) for row in estimates
    )
    for row in estimates:
        values = groups[row.week_start, row.agent_id]
        assert row.responses == len(values)
        for name, rank in sketches.PERCENTILES.items():
            low = math.floor((rank - 0.005) * len(values)) - 1
            high = math.ceil((rank + 0.005) * len(values))
            assert (
                values[max(low, 0)] <= row[name] <= values[min(high, len(values) - 1)]
            )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_percentiles_of_small_groups(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    response_filter = "frt_seconds > 0 AND week_start NOTNULL"
    exact = run_sql_definition(
        "team_facts", data_dir, "week_start, agent_id, frt_seconds", response_filter
    )
    assert_ranks_are_close(
        sketches.approx_response_percentiles(spark, data_dir).collect(),
        exact.fetchall(),
    )


def test_percentiles_of_large_groups(spark):
    row_id = col("id")
    responses_df = spark.range(1, 120_000, numPartitions=7).select(
        date_add(lit(MONDAY.date()), (row_id % 2 * 7).cast("int")).alias("week_start"),
        least(row_id % 5, lit(1)).alias("assignee_id"),
        (row_id * row_id).alias("frt_seconds"),
    )
    estimates_df = sketches.estimate_percentiles(
        responses_df.withColumn("is_support", lit(True))
    )
    assert_ranks_are_close(estimates_df.collect(), responses_df.collect())


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_distinct_customers(spark, data_root, size):
    data_dir = str(data_root / size)
    columns = "DISTINCT date_trunc('week', created_at)::DATE, author_id"
    customer_filter = "sender = 'user' AND author_id NOTNULL AND created_at NOTNULL"
    activity = run_sql_definition(
        "parsed_events", data_dir, columns, customer_filter
    ).fetchall()
    estimates = sketches.approx_distinct_customers(spark, data_dir).collect()

    assert {row.week_start for row in estimates} == {week for week, _ in activity}
    for row, (name, weeks) in product(
        estimates, {"customers": 1, "customers_4w": 4, "customers_to_date": 99}.items()
    ):
        exact = len(
            {
                customer
                for week, customer in activity
                if 0 <= (row.week_start - week).days < 7 * weeks
            }
        )
        assert row[name] == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_customers_with_high_cardinality_and_missing_weeks(spark):
    week_offset = explode(array(lit(0), when(col("id") < 50_000, 4).otherwise(0)))
    events_df = (
        spark.range(200_000)
        .withColumn("week", week_offset)
        .select(
            lit("Message").alias("part_group"),
            format_string('{"id": "%x", "type": "user"}', "id").alias("author"),
            (times.literal(MONDAY) + times.seconds(col("week") * times.WEEK)).alias(
                "created_at"
            ),
        )
    )
    _, latest_week_row = sorted(sketches.estimate_customers(events_df).collect())
    assert latest_week_row[1:] == pytest.approx((50_000, 50_000, 200_000), rel=0.05)


def test_frequent_tags_with_long_tail(spark):
    bucket = col("id") % 1000
    unique_tag = col("id").cast("string")
    tag = (
        when(bucket < 330, "hot")
        .when(bucket < 340, "one percent")
        .when(bucket < 344, "rare")
        .otherwise(unique_tag)
    )
    conversations_df = spark.range(0, 300_000, numPartitions=7).select(
        array(tag).alias("tag_names")
    )
    frequent_tags = sketches.estimate_frequent_tags(conversations_df).collect()

    estimates = {row.tag_name: row.estimate for row in frequent_tags}
    assert estimates == pytest.approx({"hot": 99_000, "one percent": 3000}, abs=1500)
    assert {row.total_occurrences for row in frequent_tags} == {300_000}


def test_frequent_tags_are_deduplicated_per_conversation(spark, awkward_dir):
    tags = run_sql_definition(
        "current_conversations", awkward_dir, "unnest(list_distinct(tag_names)) AS name"
    )
    estimates_df = sketches.approx_frequent_tags(spark, awkward_dir).select(
        "tag_name", "estimate"
    )
    assert dict(estimates_df.collect()) == dict(
        tags.aggregate("name, count(*)").fetchall()
    )
