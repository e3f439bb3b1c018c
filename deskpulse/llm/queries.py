"""Queries that run the operators over full tables with production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `pages` and `embeddings` as `<table>.parquet`. Large outputs are reported as
checksums so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from deskpulse.llm import quality, unigram
from deskpulse.llm.inner_products import top_inner_products
from deskpulse.llm.jaccard_join import similarity_classes
from deskpulse.llm.main_text import extract_main_text
from deskpulse.llm.neighbours import nearest_neighbours
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.repeats import remove_repeats
from deskpulse.llm.secret_scan import BASE_RULES, find_secrets
from deskpulse.llm.sharding import assign_shards, build_uniform_layout, get_shard_id
from deskpulse.llm.vectors import is_finite

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return quality.train(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate substrings of at least 400 bytes."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=400
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a 16-shard layout, and its shard after a 17th is added."""
    content = coalesce("text", lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(documents, build_uniform_layout(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", get_shard_id(col("doc_id"), build_uniform_layout(NUM_SHARDS + 1))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a checksum of the base rule matches."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    model = unigram.load_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = unigram.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return unigram.decode(encoded, model, target="decoded").select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_QUALITY_SCORE`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score(documents, train_quality_model(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with components quantized as `floor(64 * x)`."""
    finite = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = finite.withColumn(
        "embedding", transform("embedding", lambda x: floor(64 * x.cast("double")))
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of every 100th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)
