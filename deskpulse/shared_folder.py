"""Working storage that outlives any executor: the folder named by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every machine of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="deskpulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and get accurate size statistics.

    Use this in iterative algorithms. A checkpoint keeps its plan's size estimate, which every join multiplies, and
    after a dozen iterations computing the estimate takes longer than running the query.
    """
    path = new_run_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
