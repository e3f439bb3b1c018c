"""Streaming aggregation of weekly KPIs per agent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskpulse.catalog import job
from deskpulse.functions import fields
from deskpulse.jobs.refresh import IncrementalModel
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.live_job import LiveJob
from deskpulse.targets import DEFAULTS, Targets

_VERSION_COLUMNS = ["id", "created_at", "_sdc_extracted_at", "_sdc_sequence"]


class WeeklyKpis(LiveJob):
    """Applies both raw streams to the incremental default model, using a single checkpoint."""

    name = "live_kpis"
    feeds = {
        "raw_conversations": [
            *_VERSION_COLUMNS,
            "assignee",
            "conversation_rating",
            "priority",
            "state",
        ],
        "raw_parts": [*_VERSION_COLUMNS, "conversation_id", "part_group", "author"],
    }

    def __init__(
        self, desk: HelpDesk, warehouse: Warehouse, targets: Targets = DEFAULTS
    ) -> None:
        super().__init__(desk, warehouse, targets)
        self.model = IncrementalModel(warehouse, self.name, desk.roster, targets)

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        conversations = streams["raw_conversations"].withColumn("is_event", lit(False))
        messages = (
            streams["raw_parts"]
            .filter(fields.is_event_type(fields.MESSAGE))
            .withColumn("is_event", lit(True))
        )
        return conversations.unionByName(messages, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.model.apply(
            batch_id, batch_df.filter(~col("is_event")), batch_df.filter("is_event")
        )

    def result(self) -> DataFrame:
        return self.model.agent_weeks.read()


@job
def stream_weekly_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Incrementally update each agent's weekly counts, including late-arriving ratings, replies and reassignments."""
    return WeeklyKpis(
        HelpDesk(spark, data_dir), Warehouse(spark, output_dir), targets
    ).replay()
