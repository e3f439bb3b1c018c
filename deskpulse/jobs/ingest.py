"""Ingestion of CSV exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.catalog import job
from deskpulse.sources import exports
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, publish_views


def ingest(
    desk: HelpDesk,
    export: exports.Export,
    warehouse: Warehouse,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse an export and save it in a single write, partitioned by status. Returns the written records.

    The `ok` partition is the typed table, and the `malformed` and `bad_time` partitions are the quarantine. Both are
    also published as views. Each export is a full snapshot, so it overwrites the previous one.
    """
    parsed_df = exports.load(desk, export, csv_path)
    records = warehouse.replace(
        f"{export.table}_records", parsed_df, partition_by=["status"]
    ).select(parsed_df.columns)
    views = {
        "accepted": exports.accepted(records),
        "quarantine": exports.get_rejected_records(records),
    }
    publish_views({f"{export.table}_{suffix}": df for suffix, df in views.items()})
    return records


@job
def conversations_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    conversations_csv: str | None = None,
) -> DataFrame:
    """Ingest the conversations export with normalized ids and UTC timestamps, and quarantine invalid records."""
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return ingest(desk, exports.CONVERSATIONS, warehouse, conversations_csv).drop(
        "csv_text"
    )


@job
def events_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    events_csv: str | None = None,
) -> DataFrame:
    """Ingest the events export with normalized ids, UTC timestamps and author types, and quarantine invalid records."""
    return ingest(
        HelpDesk(spark, data_dir),
        exports.EVENTS,
        Warehouse(spark, output_dir),
        events_csv,
    ).drop("csv_text")
