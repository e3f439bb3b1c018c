"""Add expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_parsed(df: DataFrame, *columns: Column) -> DataFrame:
    """Add aliased columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter on it, including null checks inferred from joins,
    so JSON would be parsed two or three times. A generator blocks that predicate pushdown. Filters on the
    other columns are still pushed down to the scan.
    """
    return df.select("*", inline(array(struct(*columns))))
