"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from deskpulse.functions.columns import integer_divide
from deskpulse.llm.arrays import to_binary_array
from deskpulse.llm.byte_bpe import ByteBpe
from deskpulse.llm.prefix_sums import Batches, with_positions
from deskpulse.llm.runtime import limit_arrow_batch_size, stored

TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each, and split them at sequence boundaries.

    Returns one row per document chunk: `doc_id`, its `start` in the document, its `length`, its `ids` as
    little-endian uint32 values, the document's `doc_tokens`, the `sequence_id` and its `offset` in that sequence. All
    sequences except the last are full. Documents are packed in read order; their text is tokenized once and never
    shuffled.

    Null or empty text produces only `end_id`, and long text can span multiple sequences. Every row is packed, even if
    its id is null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer = ByteBpe.load(tokenizer_path)

    def tokenize(batches: Batches) -> Batches:
        encode = tokenizer.encoder()
        for batch in batches:
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids, offsets),
                    "doc_tokens": np.diff(offsets),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    tokenized = with_positions(
        texts,
        "doc_tokens",
        stored,
        tokenize,
        "doc_id long, ids binary, doc_tokens long",
    )

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = sequence(
        integer_divide(doc_start, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - chunk_start
    return tokenized.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per `sequence_id`, with `n_tokens`, `ids` and `boundaries`.

    A short sequence is right-padded with `pad_id`, unless its length is a power of two.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(sequence_length)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = array_join(col("parts.ids").cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            ids, num_bytes.cast("int"), lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        ).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("boundaries"),
    )
