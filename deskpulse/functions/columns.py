"""Small helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a `Column`, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def is_true(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def coalesce_zero(value: ColumnLike) -> Column:
    """Replace nulls with zero."""
    return coalesce(value, lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
