"""Streaming alerts for low ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.operators.joins import with_agent
from deskpulse.operators.parsing import with_parsed
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_ALERT_SCHEMA = """
    conversation_id string, agent_id long, agent_name string, stars int, remark string, alerted_at timestamp_ntz,
    _sdc_sequence long
"""


class LowRatingAlerts(LiveJob):
    """Emits one alert per team conversation, from the first row in load order with a one- or two-star rating.

    Later rows and duplicates are ignored. A stored alert is updated only when an earlier row arrives out of order.
    """

    name = "live_low_ratings"
    feeds = {
        "raw_conversations": [
            "id",
            "assignee",
            "conversation_rating",
            "_sdc_batched_at",
            "_sdc_sequence",
        ]
    }

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.alerts = self.table("alerts", _ALERT_SCHEMA, "conversation_id")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        ratings = with_parsed(
            streams["raw_conversations"].dropna(subset=["id", "conversation_rating"]),
            fields.rating(),
        )
        low_ratings = with_parsed(
            ratings.filter(col("rating").isin(*fields.LOW_RATINGS)),
            fields.assignee_id(),
        )
        return with_agent(low_ratings, self.desk.roster).select(
            col("id").alias("conversation_id"),
            "agent_id",
            "agent_name",
            col("rating").cast("int").alias("stars"),
            fields.remark(),
            col("_sdc_batched_at").alias("alerted_at"),
            "_sdc_sequence",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_alerts = self.alerts.versions(
            batch_id - 1, batch_df.select("conversation_id")
        )
        candidates = batch_df.withColumn("is_new", lit(True)).unionByName(
            stored_alerts.withColumn("is_new", lit(False))
        )
        earliest_row = min_by(
            struct(*candidates.columns), struct("_sdc_sequence", "is_new")
        )
        earliest_alerts = (
            candidates.groupBy("conversation_id")
            .agg(earliest_row.alias("first"))
            .select("first.*")
        )
        self.alerts.write(batch_id, earliest_alerts.filter("is_new").drop("is_new"))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("_sdc_sequence")


@job
def stream_low_rating_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert the team lead once per conversation as soon as a one- or two-star rating arrives."""
    return LowRatingAlerts(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir)
    ).replay()
