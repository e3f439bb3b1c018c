"""Validate the team roster and apply manual edits to it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from deskpulse.functions.columns import is_true, named, coalesce_zero
from deskpulse.operators.joins import flag_team

MAX_NAME_LENGTH = 100
UPSERT, REMOVE = "upsert", "remove"


class InvalidRosterError(ValueError):
    """The roster violates a constraint, so reports built on it would drop or double-count conversations."""


def create_roster(spark: SparkSession, names_by_id: Mapping[int, str]) -> DataFrame:
    """Create a roster from literal values, for teams that keep it in code rather than in a table."""
    ids = lit(list(names_by_id)).cast("array<long>").alias("agent_id")
    names = lit(list(names_by_id.values())).cast("array<string>").alias("agent_name")
    # Unlike the result of `createDataFrame`, this DataFrame has a known size and can be broadcast.
    return spark.range(1).select(inline(arrays_zip(ids, names)))


def count_violations(roster: DataFrame) -> DataFrame:
    """Count the roster rows that violate each constraint."""
    counts_by_id = roster.groupBy("agent_id").agg(
        count("*").alias("rows"),
        count_if(col("agent_name").isNull()).alias("null_names"),
        count_if(length("agent_name") > MAX_NAME_LENGTH).alias("long_names"),
    )
    has_id = col("agent_id").isNotNull()
    rules = {
        "null_id": when(~has_id, col("rows")),
        "repeated_id": when(has_id, col("rows") - 1),
        "null_name": col("null_names"),
        "long_name": col("long_names"),
    }
    totals = counts_by_id.agg(
        *named(
            {rule: coalesce_zero(F.sum(row_count)) for rule, row_count in rules.items()}
        )
    )
    return totals.unpivot([], list(rules), "rule", "violations")


def validate_roster(roster: DataFrame, allow_long_names: bool = False) -> None:
    """Raise `InvalidRosterError` unless the roster meets its constraints."""
    violations = dict(count_violations(roster).filter(col("violations") > 0).collect())
    if allow_long_names:
        violations.pop("long_name", None)
    if violations:
        raise InvalidRosterError(
            f"Rows of the roster break its constraints: {violations}"
        )


def _edit_violation_conditions() -> dict[str, Column]:
    is_upsert = col("edit_kind") == UPSERT
    return {
        "null_id": col("agent_id").isNull(),
        "null_time": col("edited_at").isNull(),
        "bad_kind": ~is_true(col("edit_kind").isin(UPSERT, REMOVE)),
        "null_name": is_upsert & col("agent_name").isNull(),
        "long_name": is_upsert & (length("agent_name") > MAX_NAME_LENGTH),
    }


def _with_broken_rules(edits: DataFrame) -> DataFrame:
    rule_names = array(
        *(
            when(condition, rule)
            for rule, condition in _edit_violation_conditions().items()
        )
    )
    return edits.withColumn("broken_rules", array_compact(rule_names))


def find_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that fail validation, with their `broken_rules`."""
    return _with_broken_rules(edits).filter(size("broken_rules") > 0)


def _get_latest_valid_edits(edits: DataFrame) -> DataFrame:
    valid_edits = _with_broken_rules(edits).filter(size("broken_rules") == 0)
    return valid_edits.groupBy("agent_id").agg(
        F.max(struct("edited_at", "edit_id", "edit_kind", "agent_name")).alias(
            "last_edit"
        )
    )


def audit_edits(edits: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the invalid or no-op edits per rule and report the lowest matching edit ID."""
    flagged = flag_team(_with_broken_rules(edits), roster, "agent_id", "is_known")
    is_valid = size("broken_rules") == 0
    rules = _edit_violation_conditions() | {
        "superseded": is_valid & (col("edit_id") != col("last_edit.edit_id")),
        "unknown_removal": is_valid & (col("edit_kind") == REMOVE) & ~col("is_known"),
    }
    findings = [
        struct(
            lit(rule).alias("rule"),
            count_if(condition).alias("violations"),
            F.min(when(condition, col("edit_id"))).alias("first_edit_id"),
        )
        for rule, condition in rules.items()
    ]
    summary = flagged.join(_get_latest_valid_edits(edits), "agent_id", "left").agg(
        array(*findings).alias("findings")
    )
    return summary.select(inline("findings"))


def plan_changes(roster: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge the latest valid edits with the roster, labelling each existing or new agent with a `change` type."""
    edit_kind = col("last_edit.edit_kind")
    old_name = col("agent_name")
    new_name = when(edit_kind == UPSERT, col("last_edit.agent_name"))
    change_type = (
        when(edit_kind == REMOVE, "removed")
        .when(old_name.isNull(), "added")
        .when(old_name != new_name, "renamed")
        .otherwise("unchanged")
    )
    return (
        roster.join(_get_latest_valid_edits(edits), "agent_id", "full")
        .filter(old_name.isNotNull() | new_name.isNotNull())
        .select(
            "agent_id",
            coalesce(new_name, old_name).alias("agent_name"),
            change_type.alias("change"),
        )
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Build the updated roster from the output of `plan_changes`."""
    return changes.filter(col("change") != "removed").drop("change")
