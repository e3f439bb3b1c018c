"""Full builds of the default model, the layered model and individual marts.

Tables and views are prefixed with the model name, so both models can share a directory and a session. Facts are
materialized once and reused by all marts, so the event log is scanned once per build.
"""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.catalog import job
from deskpulse.plans import default, layered
from deskpulse.plans.roster import validate_roster
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse, publish_views
from deskpulse.targets import DEFAULTS, Targets


def build_default_model(
    desk: HelpDesk, roster: DataFrame, warehouse: Warehouse, targets: Targets = DEFAULTS
) -> dict[str, DataFrame]:
    """Write the default model's roster, facts and marts, and publish every layer as a view. Returns the views."""
    validate_roster(roster, allow_long_names=True)
    roster = warehouse.replace("default_roster", roster)
    conversations = default.stage_conversations(desk.conversations)
    messages = default.stage_messages(desk.events)
    first_messages = default.find_first_messages(messages)
    facts = warehouse.replace(
        "default_facts",
        default.build_facts(conversations, first_messages, roster, targets),
    )
    marts = {
        "default_team_weeks": default.team_weeks(facts),
        "default_agent_weeks": default.agent_weeks(facts, roster),
        "default_weekday_hours": default.count_by_weekday_hour(facts, roster),
    }
    views = {
        "default_roster": roster,
        "default_conversations": default.stage_conversations(
            desk.conversations, default.raw_tags()
        ),
        "default_messages": messages,
        "default_first_messages": first_messages,
        "default_facts": facts,
        **warehouse.replace_all(marts),
    }
    publish_views(views)
    return views


def build_layered_model(
    desk: HelpDesk, roster: DataFrame, warehouse: Warehouse, targets: Targets = DEFAULTS
) -> dict[str, DataFrame]:
    """Write the layered model's roster, metrics and marts, and publish every layer as a view. Returns the views."""
    validate_roster(roster)
    roster = warehouse.replace("layered_roster", roster)
    conversations = layered.stage_conversations(desk.conversations)
    events = layered.stage_events(desk.events)
    metrics = warehouse.replace(
        "layered_metrics", layered.build_metrics(conversations, events, roster, targets)
    )
    marts = {
        "layered_team_weeks": layered.team_weeks(metrics),
        "layered_agent_weeks": layered.agent_weeks(metrics),
        "layered_heatmap": layered.build_weekly_heatmap(metrics, roster),
    }
    views = {
        "layered_roster": roster,
        "layered_conversations": conversations,
        "layered_events": events,
        "layered_first_responses": layered.get_first_responses(metrics),
        "layered_metrics": metrics,
        **warehouse.replace_all(marts),
    }
    publish_views(views)
    return views


@job
def weekly_report_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Build the default model from raw tables to marts, and return weekly team metrics."""
    desk = HelpDesk(spark, data_dir)
    return build_default_model(
        desk, desk.roster, Warehouse(spark, output_dir), targets
    )["default_team_weeks"]


@job
def agent_weekly_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Rebuild only the default model's mart of weekly volume, satisfaction and response metrics per agent."""
    desk = HelpDesk(spark, data_dir)
    mart = default.agent_weeks(default.load_facts(desk, targets), desk.roster)
    return Warehouse(spark, output_dir).replace("default_agent_weeks", mart)


@job
def volume_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild only the default model's mart of conversation counts by weekday and hour. Does not read events."""
    desk = HelpDesk(spark, data_dir)
    mart = default.count_by_weekday_hour(
        default.stage_conversations(desk.conversations), desk.roster
    )
    return Warehouse(spark, output_dir).replace("default_weekday_hours", mart)


@job
def layered_model_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Build the layered model from raw tables to marts, and return weekly team metrics."""
    desk = HelpDesk(spark, data_dir)
    return build_layered_model(
        desk, desk.roster, Warehouse(spark, output_dir), targets
    )["layered_team_weeks"]


@job
def layered_conversation_metrics(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Return each conversation row with its agent and response time, and publish the answered rows as a view."""
    metrics = layered.load_metrics(HelpDesk(spark, data_dir), targets)
    publish_views({"layered_first_responses": layered.get_first_responses(metrics)})
    return metrics


@job
def layered_agent_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Rebuild only the layered model's mart of weekly closures, ratings and response times per agent."""
    mart = layered.agent_weeks(layered.load_metrics(HelpDesk(spark, data_dir), targets))
    return Warehouse(spark, output_dir).replace("layered_agent_weeks", mart)


@job
def layered_weekly_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild only the layered model's mart of volume by week, weekday and hour. Does not read events."""
    desk = HelpDesk(spark, data_dir)
    mart = layered.build_weekly_heatmap(
        layered.stage_conversations(desk.conversations), desk.roster
    )
    return Warehouse(spark, output_dir).replace("layered_heatmap", mart)
