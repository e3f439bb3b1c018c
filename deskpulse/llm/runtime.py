"""Spark session helpers for limiting Arrow batch size and materializing DataFrames so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskpulse.shared_folder import new_run_dir

Store = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. Python worker memory usage scales with batch size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Its shuffle files are deleted without waiting for GC."""
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory. The files are retained for the caller to read."""
    return _materialize(frame, new_run_dir(frame.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` that materializes DataFrames in a new temporary directory, deleted on exit."""
    temp_dir = new_run_dir(spark)
    try:
        yield lambda frame: _materialize(frame, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
