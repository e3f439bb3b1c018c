"""A splittable CSV reader that supports multiline fields and preserves each record's raw text.

Counting quotes from the start of a file would let one unmatched quote corrupt all later records. Instead, lines are
merged only if the result is well-formed. A merge with the wrong field count is allowed only if none of its lines could
belong to a valid record. Every other line is treated as a single-line record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deskpulse.functions import csv_text
from deskpulse.operators import ordered
from deskpulse.operators.joins import join_lookup
from deskpulse.shared_folder import materialize

_SEGMENT_KEYS = ["file", "stretch"]


def read_records(spark: SparkSession, path: str, field_names: list[str]) -> DataFrame:
    """Read CSV files into one `record_id` and `csv_text` row per record. IDs are unique but not consecutive.

    Blank lines are skipped, and so is a file's first line if it is an unquoted header.
    """
    text = col("value")
    stays_quoted = csv_text.has_unclosed_quote(concat(lit('"'), text))
    # Most lines cannot open, continue or close a multiline quoted field, so their text is never shuffled.
    is_plain = ~stays_quoted & (regexp_count(text, lit('"')) % 2 == 0)
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("record_id"),
        text,
    )

    # A segment (`stretch`) is a line that cannot be entirely inside a quoted field, plus the following lines that can.
    flagged = lines.withColumns(
        {"starts": (~stays_quoted).cast("int"), "value": when(~is_plain, text)}
    )
    indexed = ordered.scan(
        flagged,
        ["file"],
        ["split", "record_id"],
        before=ordered.sum_before("starts"),
        line=ordered.row_index(),
    )
    is_header = (col("line") == 0) & lower(text).startswith(f"{field_names[0]},")
    candidates = materialize(indexed.filter(~is_header & text.isNotNull()))

    parts = _find_multiline_record_parts(candidates, len(field_names))
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    merged = (
        parts.groupBy(*_SEGMENT_KEYS)
        .agg(min_by("record_id", "line"), array_join(sorted_lines, "\n"))
        .drop(*_SEGMENT_KEYS)
    )
    unmerged = candidates.join(parts, "record_id", "left_anti")
    records = (
        lines.filter(is_plain)
        .select("record_id", text)
        .union(unmerged.select("record_id", text))
        .union(merged)
    )
    return records.select(
        "record_id", regexp_replace(text, r"\r\z", "").alias("csv_text")
    ).filter("csv_text != ''")


def _find_multiline_record_parts(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return the lines of each multiline record: a segment that opens a quoted field, plus its closing line."""
    text = col("value")
    is_segment_start = col("starts") == 1
    quoted_text = concat(lit('"'), text)
    segment_lines = lines.withColumns(
        {
            "stretch": col("before") + col("starts"),
            "ends": (is_segment_start & csv_text.has_unclosed_quote(text)).cast("int"),
            "as_record": concat(
                when(is_segment_start, text).otherwise(quoted_text), lit('"')
            ),
        }
    )
    closing_lines = lines.filter(
        is_segment_start & csv_text.is_complete_line(quoted_text)
    ).withColumns({"stretch": col("before"), "ends": lit(1), "as_record": quoted_text})
    parts = segment_lines.unionByName(closing_lines)
    delimiter_count = F.sum(size(csv_text.split_record("as_record")) - 1).alias(
        "commas"
    )
    is_full_record = csv_text.is_complete_line(text) & (
        size(csv_text.split_record(text)) == num_fields
    )
    is_ambiguous = bool_or(
        is_full_record
        | (csv_text.has_unclosed_quote(text) & csv_text.is_complete_line(quoted_text))
    )
    stats = parts.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("ends").alias("ends"), delimiter_count, is_ambiguous.alias("is_contested")
    )
    is_mergeable = (col("ends") == 2) & (
        (col("commas") == num_fields - 1) | ~col("is_contested")
    )
    mergeable = stats.filter(is_mergeable).select(*_SEGMENT_KEYS)

    # A line that closes one record cannot open the next, so keep every other segment in a consecutive run.
    successors = mergeable.select(
        "file", (col("stretch") + 1).alias("stretch"), lit(True).alias("follows")
    )
    run_start = when(col("follows").isNull(), col("stretch"))
    runs = ordered.scan(
        mergeable.join(successors, _SEGMENT_KEYS, "left"),
        ["file"],
        ["stretch"],
        first=ordered.max_before(run_start),
    )
    record_keys = runs.filter(
        (col("stretch") - coalesce(run_start, "first")) % 2 == 0
    ).select(*_SEGMENT_KEYS)
    return join_lookup(parts, record_keys, *_SEGMENT_KEYS, how="inner")
