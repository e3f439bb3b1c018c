"""Pipeline from raw documents to training sequences: filter, deduplicate, mask secrets and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All stages except the
last preserve the input columns. Edge cases are handled by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from deskpulse.llm.jaccard_join import drop_near_duplicates
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import filter_by_quality
from deskpulse.llm.queries import (
    BYTE_BPE_FILE,
    MIN_QUALITY_SCORE,
    train_quality_model,
    read_table,
    resolve_tokenizer_path,
)
from deskpulse.llm.repeats import remove_repeats
from deskpulse.llm.runtime import scratch, stored
from deskpulse.llm.secret_scan import mask_secrets

# Approximate lower bound on the size of 50 words of prose.
MIN_PASSAGE_BYTES = 240


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages. Drop a document only if the removal leaves it blank."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    cleaned = remove_repeats(nested_docs, MIN_PASSAGE_BYTES).filter(
        (size("removed") == 0) | col("text").rlike(r"\S")
    )
    columns = [
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    ]
    return _recounted(cleaned.select(*columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return _recounted(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split the token ids into segments packed into 2048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", crc32("ids")
    )


def _recounted(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
