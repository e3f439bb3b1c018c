"""Deduplication of the row versions delivered by the loader."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from deskpulse.functions.columns import ColumnLike


def load_order() -> Column:
    """Return the sort key for an id's versions: extraction time (nulls first), then sequence number."""
    return struct("_sdc_extracted_at", "_sdc_sequence").alias("version")


def latest(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    columns: Sequence[ColumnLike],
    order: ColumnLike | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Deduplicate by `keys`, returning `columns` from the row with the highest `order` (load order by default).

    Rows are partially aggregated before the shuffle, so a hot key with many versions or duplicates shuffles only
    one row per task. Null is treated as a regular key.

    `keep` filters on the latest row: if that row fails the predicate, the key is dropped even if older rows pass.
    Rows that fail it are shuffled without their payload columns.
    """
    payload = struct(*columns) if keep is None else when(keep, struct(*columns))
    latest_payload = max_by(payload, load_order() if order is None else order)
    deduplicated = (
        df.groupBy(*keys)
        .agg(latest_payload.alias("_latest"))
        .filter(col("_latest").isNotNull())
    )
    return deduplicated.select("*", "_latest.*").drop("_latest")
