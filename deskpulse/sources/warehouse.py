"""Read and write warehouse tables and publish temporary views."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deskpulse.shared_folder import new_run_dir

Result = TypeVar("Result")

_log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "ignoreNullFields": False,
    # Narrow tables compress so well that a default-sized row group would hold too many rows for one task.
    "parquet.block.row.count.limit": 250_000,
}


class Warehouse:
    """A directory on any Hadoop file system, with one subdirectory per table.

    `root` defaults to a new directory under the session's `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_run_dir(spark)

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored copy."""
        df.write.save(
            self.path(name), file_format, "overwrite", partition_by, **_WRITE_OPTIONS
        )
        _log.info("Stored %s", self.path(name))
        return self.spark.read.load(self.path(name), file_format, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return the stored copies."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def finished_tables(self, subdir: str) -> list[str]:
        """List the names of the tables in `subdir` that have a `_SUCCESS` marker."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        parent = hadoop_path(self.path(subdir))
        fs = parent.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
        children = (
            [entry.getPath() for entry in fs.listStatus(parent)]
            if fs.exists(parent)
            else []
        )
        return [
            child.getName()
            for child in children
            if fs.exists(hadoop_path(child, _SUCCESS_MARKER))
        ]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def publish_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views, replacing any views with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
