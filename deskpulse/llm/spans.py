"""Column expressions over arrays of zero-based, half-open spans [`start`, `end`)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

EMPTY_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(start.alias("start"), end.alias("end"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes log n passes, whereas appending would take n."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return evaluate_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), F.length(F.bin(size(arr))) - 1), arr, scan_step
        ),
    )


def merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be non-decreasing."""

    def merge(arr: Column) -> Column:
        first_spans = F.filter(
            arr, lambda x, i: coalesce(x["start"] > get(arr, i - 1)["end"], lit(True))
        )
        last_spans = F.filter(
            arr, lambda x, i: coalesce(x["end"] < get(arr, i + 1)["start"], lit(True))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return evaluate_once(spans, merge)


def union(spans: Column) -> Column:
    """Merge spans that are sorted by start and may be nested."""
    return merge_sorted_spans(
        zip_with(spans["start"], prefix_scan(spans["end"], greatest), span)
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, non-overlapping spans."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), span
    )
