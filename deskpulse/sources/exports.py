"""Parse CSV exports of the raw tables, either from a table of records or from files.

Both sources yield one row per record with `record_id`, `status`, the typed columns and `csv_text`. The status is
`malformed`, `header`, `bad_time` or `ok`. Only `ok` records have values, and only rejected ones keep their raw text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from deskpulse.functions import csv_text, fields
from deskpulse.operators.parsing import with_parsed
from deskpulse.sources.csv_files import read_records
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.tables import HelpDesk

REJECTED_STATUSES = ("malformed", "bad_time")


@dataclass(frozen=True)
class Export:
    """A CSV export definition: its source table, the raw table that defines its schema and the columns to extract."""

    table: str
    raw_table: str
    conversation_field: str
    details: Callable[[], dict[str, Column]]

    @property
    def field_names(self) -> list[str]:
        """The record's field names, in schema order."""
        return SCHEMAS[self.raw_table].fieldNames()


CONVERSATIONS = Export(
    table="export_conversations",
    raw_table="raw_conversations",
    conversation_field="id",
    details=lambda: {
        name: col(name)
        for name in ("priority", "assignee", "conversation_rating", "tags")
    },
)
EVENTS = Export(
    table="export_parts",
    raw_table="raw_parts",
    conversation_field="conversation_id",
    details=lambda: {
        "part_group": col("part_group"),
        "author_type": coalesce(fields.author_type(), lit("")),
    },
)


def parse_records(records: DataFrame, export: Export) -> DataFrame:
    """Parse a DataFrame of `record_id` and `csv_text` into typed columns with a validation status."""
    names = export.field_names
    fields_df = with_parsed(
        records, csv_text.split_record("csv_text").alias("values")
    ).select(
        "record_id",
        "csv_text",
        (~csv_text.is_valid_record("csv_text", "values", len(names))).alias(
            "is_malformed"
        ),
        *(
            csv_text.unquoted(get("values", index)).alias(name)
            for index, name in enumerate(names)
        ),
    )
    return _validate_and_cast(fields_df, export)


def parse_files(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Parse CSV files with the same rules as `parse_records`. Even a single file can be split across tasks."""
    return parse_records(read_records(spark, path, export.field_names), export)


def _validate_and_cast(fields_df: DataFrame, export: Export) -> DataFrame:
    status = (
        when(col("is_malformed"), "malformed")
        .when(col("id") == "ID", "header")
        .when(col("created_at").isNotNull() & col("utc_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    validated = with_parsed(
        fields_df, csv_text.utc_time("created_at").alias("utc_time")
    ).withColumn("status", status)
    typed_cols = {
        "conversation_id": csv_text.normalize_id(export.conversation_field),
        "created_at": col("utc_time"),
        **export.details(),
    }
    return validated.select(
        "record_id",
        "status",
        *(
            when(col("status") == "ok", value).alias(name)
            for name, value in typed_cols.items()
        ),
        when(col("status").isin(*REJECTED_STATUSES), col("csv_text")).alias("csv_text"),
    )


def load(desk: HelpDesk, export: Export, csv_path: str | None = None) -> DataFrame:
    """Parse the files at `csv_path` if given, otherwise the export's source table."""
    if csv_path is not None:
        return parse_files(desk.spark, csv_path, export)
    return parse_records(desk.table(export.table), export)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records with their typed columns."""
    return parsed.filter(col("status") == "ok").drop("status", "csv_text")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with the rejection reason and raw text."""
    status = col("status")
    return parsed.filter(status.isin(*REJECTED_STATUSES)).select(
        "record_id", status.alias("reason"), "csv_text"
    )
