"""Exact substring deduplication: remove long passages repeated anywhere in a corpus, using sharded suffix arrays.

A suffix array of the whole corpus would not fit in one task. Instead, texts are split into segments such that all
occurrences of a window share an anchor (see `segments`). A non-periodic segment with a unique anchor cannot contain a
duplicate. Identical segments are indexed once, with their count. Segments are then sharded by anchor, and each shard
gets its own Burrows-Wheeler transform, on which interval expansion finds the repeated windows (see `bwt`).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from deskpulse.llm.arrays import changes, iter_chunks, flatten_bytes
from deskpulse.llm.bwt import find_repeated_ranges
from deskpulse.llm.runtime import (
    BATCH_BYTES,
    Store,
    limit_arrow_batch_size,
    scratch,
    get_shuffle_partitions,
    stored,
)
from deskpulse.llm.segments import split_segments, may_overlap_itself
from deskpulse.llm.spans import EMPTY_SPANS, find_gaps, merge_sorted_spans, span
from deskpulse.operators.joins import broadcast_if_small, join_lookup

# Bytes of text per BWT index, sized to fit in the CPU cache.
_INDEX_BYTES = 384 << 10


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from each `text` all substrings of at least `min_bytes` bytes that occur more than once in the corpus.

    Every occurrence is removed, within or across documents, including overlapping ones. Matches never cross document
    boundaries. Other columns are preserved, and these are added or replaced: `n_bytes` of the original text, the
    `removed` spans as byte offsets (`start`, `end`), and the `kept` bytes. The new `text` equals `kept`, except that
    multi-byte characters split by a span boundary are retained in full.

    Null and short texts are unchanged. Rows are keyed by `doc_id` and a 64-bit hash of the text, so null or duplicate
    ids are safe; duplicate rows count as repeats of each other. Empty input returns an empty DataFrame.

    A skewed anchor, with more than `max_anchor_bytes` of distinct segments, is split using longer anchors. This bounds
    memory per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    )
    content = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        struct("*").alias("row"), key.alias("key"), content.alias("bytes")
    )

    with scratch(spark) as materialize:
        texts_with_counts = texts.select(
            "key", "bytes", lit(1).cast("long").alias("copies")
        )
        repeated = _find_repeated_spans(
            texts_with_counts,
            min_bytes,
            math.ceil(min_bytes / 3),
            max_anchor_bytes,
            materialize,
        )
        grouped = repeated.groupBy("key").agg(
            sort_array(collect_set(span(col("start"), col("end")))).alias("all")
        )
        spans = stored(
            grouped.select("key", merge_sorted_spans(col("all")).alias("removed"))
        )

    removed = coalesce("removed", expr(EMPTY_SPANS))
    num_bytes = F.length("bytes")
    cleaned_text = _remove_spans(transform("removed", _align_to_char_boundaries)).cast(
        "string"
    )
    output_columns = {
        "text": when(col("removed").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_bytes": num_bytes.cast("long"),
        "removed": removed,
        "kept": when(col("removed").isNull(), col("bytes")).otherwise(
            _remove_spans(removed)
        ),
    }
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    joined = texts.drop("bytes").join(broadcast_if_small(spans), "key", "left")
    joined = joined.withColumn("bytes", coalesce("row.text", lit("")).cast("binary"))
    return joined.select(row.alias("row")).select("row.*")


def _remove_spans(spans: Column) -> Column:
    remaining_parts = transform(
        find_gaps(spans, F.length("bytes")),
        lambda gap: substring(
            "bytes", gap["start"] + 1, gap["end"] - gap["start"]
        ).cast("string"),
    )
    return array_join(remaining_parts, "").cast("binary")


def _align_to_char_boundaries(removed: Column) -> Column:
    """Shrink a byte span to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        return coalesce(
            *(
                when(~substring("bytes", pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            ),
            offset,
        )

    start = find_boundary(removed["start"], 1)
    return span(start, greatest(start, find_boundary(removed["end"], -1)))


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    max_anchor_bytes: int,
    materialize: Store,
) -> DataFrame:
    """Find the spans (`key`, `start`, `end`) covered by repeated windows in `texts` (`key`, `bytes`, `copies`)."""
    segments = materialize(_split_into_segments(texts, window, anchor_bytes))
    occurrence_count = F.sum(col("copies") + col("periodic").cast("int")).alias(
        "mentions"
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrence_count)
        .filter("mentions > 1")
        .select("anchor")
    )
    candidates = materialize(
        join_lookup(segments, repeated_anchors, "anchor", how="left_semi")
    )
    location_aggs = [first(name).alias(name) for name in ("key", "start", "length")]
    distinct = materialize(
        candidates.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )

    bytes_per_anchor = distinct.groupBy("anchor").agg(F.sum("length").alias("load"))
    total_bytes, largest_group_bytes = (
        value or 0
        for value in bytes_per_anchor.agg(F.sum("load"), F.max("load")).first()
    )
    parallelism = min(
        8 * get_shuffle_partitions(texts.sparkSession), total_bytes // _INDEX_BYTES
    )
    num_shards = max(math.ceil(total_bytes / BATCH_BYTES), parallelism, 1)
    contents = _with_segment_bytes(distinct, texts)

    if largest_group_bytes <= max_anchor_bytes or anchor_bytes == window:
        repeated = _search_shards(contents, window, num_shards)
    else:
        skewed_anchors = materialize(
            bytes_per_anchor.filter(col("load") > max_anchor_bytes)
        )
        contents = materialize(
            contents.join(broadcast_if_small(skewed_anchors), "anchor", "left")
        )
        skewed_texts = materialize(
            contents.filter("load IS NOT NULL").select(
                col("digest").alias("key"), "bytes", "copies"
            )
        )
        skewed_spans = _find_repeated_spans(
            skewed_texts,
            window,
            window - (window - anchor_bytes) // 4,
            max_anchor_bytes,
            materialize,
        )
        repeated = _search_shards(
            contents.filter("load IS NULL"), window, num_shards
        ).union(skewed_spans)

    joined = candidates.join(repeated.toDF("digest", "first", "last"), "digest")
    start = col("start")
    return joined.select(
        "key", (start + col("first")).alias("start"), (start + col("last")).alias("end")
    )


def _split_into_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            row_indices, starts, lengths, anchors = split_segments(
                data, offsets, window, anchor_bytes
            )
            text = data.tobytes()
            digests = []
            is_periodic = []
            for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
                segment = text[start : start + length]
                digests.append(xxhash.xxh3_128_digest(segment))
                is_periodic.append(may_overlap_itself(segment, window))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "copies": batch["copies"].take(row_indices),
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "digest": pa.array(digests, pa.binary()),
                    "periodic": pa.array(is_periodic, pa.bool_()),
                }
            )

    base_schema = f"key {texts.schema['key'].dataType.simpleString()}, copies long"
    return texts.mapInArrow(
        segment_batches,
        f"{base_schema}, start int, length int, anchor long, digest binary, periodic boolean",
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its source text, reading each text once regardless of its segment count."""
    segments_by_key = segments.groupBy("key").agg(
        collect_list(struct("anchor", "digest", "copies", "start", "length")).alias(
            "segments"
        )
    )
    sources = texts.drop("copies").dropDuplicates(["key"]).join(segments_by_key, "key")
    exploded = sources.select("bytes", inline("segments"))
    content = substring("bytes", col("start") + 1, col("length"))
    return exploded.select("anchor", "digest", "copies", content.alias("bytes"))


def _search_shards(segments: DataFrame, window: int, num_shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        data, offsets = flatten_bytes(shard["bytes"])
        copies = shard["copies"].to_numpy()
        group_bounds = np.append(
            np.flatnonzero(changes(shard["anchor"].to_numpy())), len(shard)
        )
        results = []
        for chunk in iter_chunks(np.diff(offsets[group_bounds]), _INDEX_BYTES):
            low = group_bounds[chunk.start]
            high = group_bounds[chunk.stop]
            chunk_data = data[offsets[low] : offsets[high]]
            chunk_offsets = offsets[low : high + 1] - offsets[low]
            row_indices, starts, ends = find_repeated_ranges(
                chunk_data, chunk_offsets, copies[low:high], window
            )
            columns = [
                shard["digest"].take(low + row_indices),
                starts.astype(np.int32),
                ends.astype(np.int32),
            ]
            results.append(pa.table(columns, names=["key", "start", "end"]))
        return pa.concat_tables(results)

    sharded = segments.withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "key binary, start int, end int"
    )
