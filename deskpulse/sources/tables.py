"""Readers for the help desk's input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions import json_text
from deskpulse.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class HelpDesk:
    """Lazy access to the input tables, with their declared schemas.

    `location` is a directory containing `<table>.parquet` for each table, or `catalog:<database>` for tables in
    the session's catalog. A table only has to exist if a job uses it.
    """

    spark: SparkSession
    location: str

    def __post_init__(self) -> None:
        self.spark.conf.set(json_text.ALLOW_DUPLICATE_KEYS_CONF, "true")

    def table(self, name: str) -> DataFrame:
        """Read an input table by name, applying its declared schema."""
        if str(self.location).startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
            ).to(SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    @cached_property
    def conversations(self) -> DataFrame:
        """One row per ingested version of a conversation."""
        return self.table("raw_conversations")

    @cached_property
    def events(self) -> DataFrame:
        """One row per ingested version of an event, such as a message, assignment or closure."""
        return self.table("raw_parts")

    @cached_property
    def roster(self) -> DataFrame:
        """One row per agent on the team."""
        return self.table("support_agents")

    @cached_property
    def roster_edits(self) -> DataFrame:
        """Manual edits that have not yet been applied to the roster."""
        return self.table("roster_edits")

    @cached_property
    def calendar(self) -> DataFrame:
        """The team's business hours, with one row per interval."""
        return self.table("business_calendar")

    @cached_property
    def work_log(self) -> DataFrame:
        """One row per work interval that an agent spent on an action."""
        return self.table("agent_work_log")
