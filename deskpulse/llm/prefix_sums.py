"""Compute global prefix sums over a DataFrame in two passes, without shuffling its rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from deskpulse.llm.arrays import lengths_to_offsets
from deskpulse.llm.runtime import Store
from deskpulse.operators.joins import broadcast_if_small

Batches = Iterator[pa.RecordBatch]


def with_positions(
    df: DataFrame,
    weight_col: str,
    materialize: Store,
    preprocess: Callable[[Batches], Batches] = iter,
    schema: str | None = None,
) -> DataFrame:
    """Add `position`, the exclusive prefix sum of `weight_col`, in partition order and then row order.

    The first pass materializes each row with its prefix sum within the partition, which keeps the order stable across
    task retries. The second adds the totals of the preceding partitions. `preprocess` can transform the batches
    during the first pass, with `schema` as its output schema.
    """

    def add_local_positions(batches: Batches) -> Batches:
        running_total = 0
        for batch in preprocess(batches):
            offsets = running_total + lengths_to_offsets(batch[weight_col].to_numpy())
            running_total = offsets[-1]
            yield batch.append_column("position", pa.array(offsets[:-1]))

    fields = [
        *(StructType.fromDDL(schema) if schema else df.schema),
        StructField("position", LongType()),
    ]
    local_sums = materialize(
        df.mapInArrow(add_local_positions, StructType(fields)).withColumn(
            "_partition", spark_partition_id()
        )
    )

    partition_totals = local_sums.groupBy("_partition").agg(
        F.sum(weight_col).alias("total")
    )
    preceding_total = F.sum("total").over(Window.orderBy("_partition")) - col("total")
    partition_offsets = materialize(
        partition_totals.select("_partition", preceding_total.alias("_base"))
    )
    joined = local_sums.join(broadcast_if_small(partition_offsets), "_partition")
    return joined.withColumn("position", col("position") + col("_base")).drop(
        "_partition", "_base"
    )
