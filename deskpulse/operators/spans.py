"""Sessionization of overlapping or nearby time spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from deskpulse.functions import times


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *, bridge_exact_gap: bool
) -> DataFrame:
    """Add `run`, a per-key session id. A span continues a session if it starts within the gap after earlier spans.

    Spans run from `started_at` to `ended_at`. A single task sorts all spans of a key, so pre-aggregate point
    events to one span per time bucket of `gap_seconds`: events in the same bucket always share a session, and the
    date range bounds the number of buckets.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    gap = col("started_at") - F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        gap > times.seconds(gap_seconds)
        if bridge_exact_gap
        else gap >= times.seconds(gap_seconds)
    )
    flagged = spans.withColumn("_is_break", is_new_session)
    return flagged.withColumn("run", count_if("_is_break").over(window)).drop(
        "_is_break"
    )
