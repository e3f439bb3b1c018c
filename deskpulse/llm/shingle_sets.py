"""Word shingle sets per document, with prefixes under several global token orderings for prefix filtering.

Under any global ordering, two sufficiently similar sets have at least one prefix token in common. The primary ordering
is by ascending document frequency, which keeps boilerplate out of the prefixes. The other orderings are random.
Shingles unique to one document sort first in every ordering, so they only need to be counted, not stored.

Document frequencies are corpus-wide. They are pre-aggregated per block of documents, so a very common shingle costs
one entry per block, and are shuffled as packed arrays instead of one row per shingle.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    mix_hashes,
)
from deskpulse.llm.runtime import BATCH_BYTES, get_shuffle_partitions
from deskpulse.llm.words import split_on_whitespace, hash_ngrams

_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"
_TOKENS_TYPE = pa.list_(pa.int64())
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int32(),
        "digest": pa.binary(),
        "shared": _TOKENS_TYPE,
        "prefix": _TOKENS_TYPE,
        "other_prefixes": pa.list_(_TOKENS_TYPE),
    }
)
_MIN_BLOCK_BYTES = 256 << 10


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction, num_orderings: int
) -> DataFrame:
    """Return one row per `doc_id` with the `size` of its shingle set and its prefixes.

    The other columns are null if the document has too many unique shingles to reach the similarity threshold.
    Otherwise `shared` holds the shingles that also occur in other documents, `prefix` those in the primary ordering's
    prefix (rarest first), and `other_prefixes` those in the random orderings' prefixes. Equal sets share a `digest`.
    """
    if not (shingle_size >= 1 and 0 < threshold <= 1 and num_orderings >= 1):
        raise ValueError(
            "words and orders must be positive, and threshold above 0 and at most 1"
        )
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_tasks = min(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(total_bytes / _MIN_BLOCK_BYTES),
    )
    num_blocks = num_tasks * math.ceil(total_bytes / BATCH_BYTES / num_tasks)

    def group_round_robin(df: DataFrame, key: str) -> GroupedData:
        """Group by `key` with equally many groups per task. Hash partitioning so few large groups would cause skew."""
        with_task = df.withColumn("task", (col(key) % num_tasks).cast("int"))
        return with_task.repartitionById(num_tasks, "task").groupBy("task", key)

    def to_count_keys(tokens: np.ndarray) -> np.ndarray:
        """Key each shingle by its bucket and 32 more hash bits. A collision only overestimates its frequency."""
        return ((tokens >> 32) * num_blocks >> 32 << 32 | tokens & 0xFFFFFFFF).view(
            np.int64
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys = np.sort(
            to_count_keys(np.concatenate(_hash_block_shingles(block, shingle_size)[1]))
        )
        key_starts = np.flatnonzero(changes(keys))
        counts = np.diff(key_starts, append=len(keys))
        keys = keys[key_starts]
        bucket_starts = np.flatnonzero(changes(keys >> 32))
        block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
        return _pack_counts(
            block_ids,
            keys[bucket_starts] >> 32,
            keys,
            counts,
            np.append(bucket_starts, len(keys)),
        )

    def build_block_sets(block: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        doc_freqs = doc_freqs.sort_by("bucket")
        keys, counts, offsets = _unpack_counts(doc_freqs)
        keys = np.repeat(doc_freqs["bucket"].to_numpy() << 32, np.diff(offsets)) | keys
        keys = np.append(keys, np.iinfo(np.int64).max)
        counts = np.append(counts, 1)
        rows = []
        for doc_id, tokens in zip(
            *_hash_block_shingles(block, shingle_size), strict=True
        ):
            lookup_keys = to_count_keys(tokens)
            indices = np.searchsorted(keys, lookup_keys)
            is_shared = keys[indices] == lookup_keys
            row = {"doc_id": doc_id, "size": len(tokens)}
            prefix_len = (
                int(np.count_nonzero(is_shared))
                - math.ceil(threshold * len(tokens))
                + 1
            )
            if prefix_len > 0 and len(tokens):
                shared = tokens[is_shared]
                ranks = [
                    counts[indices[is_shared]],
                    *(
                        mix_hashes(shared + np.uint64(seed))
                        for seed in range(1, num_orderings)
                    ),
                ]
                prefix, *others = (
                    shared[np.argsort(rank, kind="stable")[:prefix_len]].view(np.int64)
                    for rank in ranks
                )
                row |= {
                    "digest": xxhash.xxh3_128_digest(tokens),
                    "shared": shared.view(np.int64),
                }
                row |= {"prefix": prefix, "other_prefixes": others}
            rows.append(row)
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    by_block = group_round_robin(
        texts.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks))), "block"
    )
    doc_freqs = group_round_robin(
        by_block.applyInArrow(count_block_shingles, _COUNTS_SCHEMA), "bucket"
    ).applyInArrow(_aggregate_shingle_counts, _COUNTS_SCHEMA)
    return by_block.cogroup(group_round_robin(doc_freqs, "block")).applyInArrow(
        build_block_sets, from_arrow_schema(_SETS_SCHEMA)
    )


def _hash_block_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return a block's document ids and each document's sorted, deduplicated shingle hashes."""
    block = block.sort_by("doc_id")
    words = split_on_whitespace(pc.ascii_lower(block["text"]))
    hashes, counts = hash_ngrams(words.hashes(), words.offsets, shingle_size)
    doc_ids = block["doc_id"].to_numpy()
    doc_starts = np.flatnonzero(changes(doc_ids))
    sorted_hashes = map(
        np.sort, np.split(hashes, lengths_to_offsets(counts)[doc_starts[1:]])
    )
    return doc_ids[doc_starts].tolist(), [
        tokens[changes(tokens)] for tokens in sorted_hashes
    ]


def _pack_counts(
    block: np.ndarray,
    bucket: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    packed = [
        to_binary_array(column.astype(np.uint32), offsets)
        for column in (keys, np.minimum(counts, 0xFFFFFFFF))
    ]
    return pa.table(
        [block, bucket, *packed], names=["block", "bucket", "keys", "counts"]
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (keys, offsets), (counts, _) = flatten_bytes(table["keys"]), flatten_bytes(
        table["counts"]
    )
    return keys.view(np.uint32), counts.view(np.uint32), offsets // 4


def _aggregate_shingle_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's shingles in this bucket, dropping those that occur only once."""
    keys, counts, offsets = _unpack_counts(bucket)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & 0xFFFFFFFF).view(np.int64)
    group_ids = np.cumsum(changes(indexed_keys >> 32))
    doc_freqs = np.empty(len(keys), np.int64)
    doc_freqs[order] = np.bincount(group_ids, counts[order])[group_ids]
    is_shared = doc_freqs > 1
    id_columns = bucket["block"].to_numpy(), bucket["bucket"].to_numpy()
    return _pack_counts(
        *id_columns,
        keys[is_shared],
        doc_freqs[is_shared],
        lengths_to_offsets(is_shared)[offsets]
    )
