"""Upsert loader batches into the current conversations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from deskpulse.catalog import job
from deskpulse.jobs.increments import LoadLedger, compute_batch_cutoffs
from deskpulse.operators.versions import load_order
from deskpulse.sources.batch_table import BatchTable
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, run_concurrently

CONTENT_COLUMNS = [
    "created_at",
    "updated_at",
    "state",
    "priority",
    "assignee",
    "conversation_rating",
    "tags",
]

_STORED_SCHEMA = """
    conversation_id string, created_at timestamp_ntz, updated_at timestamp_ntz, state string, priority string,
    assignee string, conversation_rating string, tags string, _sdc_extracted_at timestamp_ntz, _sdc_sequence long,
    first_batched_at timestamp_ntz, last_batched_at timestamp_ntz
"""


class ConversationStore:
    """Each conversation's latest version. Reloads, late old versions and repeated increments do no harm."""

    def __init__(
        self, warehouse: Warehouse, name: str = "current_conversations"
    ) -> None:
        self.table = BatchTable(warehouse, name, _STORED_SCHEMA, ["conversation_id"])
        self.quarantine = BatchTable(
            warehouse, f"{name}_quarantine", SCHEMAS["raw_conversations"].toDDL()
        )
        self.ledger = LoadLedger(warehouse, f"{name}_increments")

    def apply(self, batch_id: int, raw_conversations: DataFrame) -> None:
        """Upsert raw rows, rewriting only the affected conversations, and quarantine rows with a null ID."""
        valid_rows = raw_conversations.filter(col("id").isNotNull()).withColumnRenamed(
            "id", "conversation_id"
        )
        versioned_columns = [*CONTENT_COLUMNS, "_sdc_extracted_at", "_sdc_sequence"]
        incoming = valid_rows.select(
            "conversation_id",
            *versioned_columns,
            col("_sdc_batched_at").alias("first_batched_at"),
            col("_sdc_batched_at").alias("last_batched_at"),
        )
        merged = (
            self.table.read(batch_id - 1, among=incoming.select("conversation_id"))
            .unionByName(incoming)
            .groupBy("conversation_id")
            .agg(
                max_by(struct(*versioned_columns), load_order()).alias("latest"),
                F.min("first_batched_at").alias("first_batched_at"),
                F.max("last_batched_at").alias("last_batched_at"),
            )
            .select(
                "conversation_id", "latest.*", "first_batched_at", "last_batched_at"
            )
        )
        null_id_rows = raw_conversations.filter(col("id").isNull()).exceptAll(
            self.quarantine.read(batch_id - 1)
        )
        run_concurrently(
            raw_conversations.sparkSession,
            lambda: self.table.write(batch_id, merged),
            lambda: self.quarantine.write(batch_id, null_id_rows),
        )

    def catch_up(self, raw_conversations: DataFrame, increments: int = 1) -> None:
        """Split the raw table's full history into `increments` and apply the loads not yet recorded in the ledger."""
        self.ledger.catch_up(
            {"raw_conversations": raw_conversations},
            compute_batch_cutoffs(raw_conversations, increments),
            self.apply,
        )

    def read(self) -> DataFrame:
        """Return one row per conversation, with its version sequence number and first and last batch times."""
        sequence = col("_sdc_sequence").alias("version_sequence")
        return self.table.read().select(
            "conversation_id",
            *CONTENT_COLUMNS,
            sequence,
            "first_batched_at",
            "last_batched_at",
        )


@job
def conversations_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Upsert new loader batches into the current conversations table, and return that table."""
    store = ConversationStore(Warehouse(spark, output_dir))
    store.catch_up(HelpDesk(spark, data_dir).conversations, increments)
    return store.read()
