"""Apply manual roster edits and restate the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskpulse.catalog import job
from deskpulse.functions.columns import named
from deskpulse.jobs.builds import build_default_model
from deskpulse.plans import default, roster
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets

QUARANTINE_TABLE = "roster_edits_quarantine"


@job
def roster_edit_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid roster edits, and count the edits flagged by each validation rule."""
    desk = HelpDesk(spark, data_dir)
    Warehouse(spark, output_dir).replace(
        QUARANTINE_TABLE, roster.find_invalid_edits(desk.roster_edits)
    )
    return roster.audit_edits(desk.roster_edits, desk.roster)


@job
def roster_merge_and_restate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Merge additions, removals and renames into the stored roster and rebuild the default model for the updated team.

    Returns each agent's roster change with their restated totals.
    """
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    changes = warehouse.replace_all(
        {
            QUARANTINE_TABLE: roster.find_invalid_edits(desk.roster_edits),
            "roster_changes": roster.plan_changes(desk.roster, desk.roster_edits),
        }
    )["roster_changes"]
    facts = build_default_model(
        desk, roster.apply_changes(changes), warehouse, targets
    )["default_facts"]
    totals = (
        facts.filter("is_support")
        .groupBy(col("assignee_id").alias("agent_id"))
        .agg(*named(default.counts()))
    )
    restated = changes.join(totals, "agent_id", "left").fillna(0)
    return restated.select(*changes.columns, "conversations", "rated", "within_sla")
