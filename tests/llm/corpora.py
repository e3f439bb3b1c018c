"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra so ti vé zü 語 ba de".split()


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([*[""] * 8, ",", "."])
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a copy of the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame with at most three partitions, adding extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in extra_columns.split()})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string", extra_columns)


def embeddings(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_columns: str = "",
    dtype: str = "double",
) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding) rows."""
    return table(spark, rows, f"vec_id long, embedding array<{dtype}>", extra_columns)


def load_sample_texts(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    """Load the sample documents as (doc_id, text) tuples."""
    return [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ]
