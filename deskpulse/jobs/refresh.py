"""Incrementally refresh the default model's facts and weekly counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import is_true, named, coalesce_zero
from deskpulse.jobs.increments import BATCHED_AT, LoadLedger, get_batch_time_range
from deskpulse.operators.joins import filter_by_keys
from deskpulse.operators.versions import load_order
from deskpulse.plans import default
from deskpulse.shared_folder import materialize
from deskpulse.sources.batch_table import DELETED_COLUMN, BatchTable
from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import DEFAULTS, Targets

_VERSION_FIELD = "version struct<_sdc_extracted_at: timestamp_ntz, _sdc_sequence: long>"
_MESSAGE_SCHEMA = f"event_id string, conversation_id string, created_at timestamp_ntz, author_type string, {_VERSION_FIELD}"
_FACT_SCHEMA = f"""
    conversation_id string, created_at timestamp_ntz, assignee_id long, csat_rating int, priority string, state string,
    first_user_at timestamp_ntz, first_admin_at timestamp_ntz, frt_seconds long, frt_minutes double, has_reply boolean,
    sla_met boolean, csat_positive boolean, is_support boolean, week_start date, day_of_week int, hour_of_day int,
    {_VERSION_FIELD}
"""
_AGENT_WEEK_SCHEMA = "week_start date, agent_id long, " + ", ".join(
    f"{name} long" for name in default.COUNT_COLUMNS
)

# Message columns that the facts depend on. A reload that changes any of them is a correction.
_MESSAGE_COLUMNS = ["conversation_id", "created_at", "author_type"]

_FIRST_MESSAGE_TIME_COLUMNS = ("first_user_at", "first_admin_at")


class IncrementalModel:
    """The default model stored as three tables, with each batch rewriting only the affected rows.

    `messages` holds the latest version of every human message. `conversations` holds the latest version of every
    conversation with its facts; its `version` is null if only its messages have been loaded. `agent_weeks` holds the
    team's counts by week and agent.

    The tables always match a full rebuild over all rows applied so far, regardless of arrival order. Facts retain
    the roster and targets they were built with, so use a new output directory when either changes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        roster: DataFrame,
        targets: Targets = DEFAULTS,
    ) -> None:
        self.roster = roster
        self.targets = targets
        self.messages = BatchTable(
            warehouse,
            f"{name}_messages",
            _MESSAGE_SCHEMA,
            ["event_id", "conversation_id"],
        )
        self.conversations = BatchTable(
            warehouse, f"{name}_conversations", _FACT_SCHEMA, ["conversation_id"]
        )
        self.agent_weeks = BatchTable(
            warehouse,
            f"{name}_agent_weeks",
            _AGENT_WEEK_SCHEMA,
            ["week_start", "agent_id"],
        )

    def apply(
        self, batch_id: int, raw_conversations: DataFrame, raw_events: DataFrame
    ) -> None:
        """Apply new rows from both raw tables. After a failure, retry with the same batch ID."""
        messages = self.messages.write(
            batch_id, self._message_changes(batch_id, raw_events)
        )
        changes = materialize(
            _extract_conversation_changes(raw_conversations, messages)
        )
        affected = materialize(self._touched(batch_id, changes))
        facts = self.conversations.write(
            batch_id,
            self._new_facts(batch_id, affected, changes.filter(DELETED_COLUMN)),
        )
        counts = self._recounted(
            self.agent_weeks.read(batch_id - 1),
            affected.select("old.*"),
            facts.drop(DELETED_COLUMN),
        )
        self.agent_weeks.write(batch_id, counts.filter("is_touched").drop("is_touched"))

    def facts(self) -> DataFrame:
        """Return the facts for all conversations whose conversation record has been loaded."""
        return (
            self.conversations.read().filter(col("version").isNotNull()).drop("version")
        )

    def counts_at(
        self, cutoff: datetime, raw_conversations: DataFrame, raw_events: DataFrame
    ) -> DataFrame:
        """Reconstruct `agent_weeks` as of an earlier batch time. Both raw tables must already be fully applied.

        Only conversations affected by rows after the cutoff are rebuilt.
        """
        is_after_cutoff = col(BATCHED_AT) > times.literal(cutoff)
        messages = raw_events.filter(fields.is_event_type(fields.MESSAGE))

        def get_all_versions(message_subset: DataFrame) -> DataFrame:
            return filter_by_keys(messages, materialize(message_subset.select("id")))

        message_conversation_ids = get_all_versions(
            messages.filter(is_after_cutoff)
        ).select("conversation_id")
        affected_ids = materialize(
            message_conversation_ids.union(
                raw_conversations.filter(is_after_cutoff).select("id")
            ).distinct()
        )
        staged_conversations = default.stage_conversations(
            filter_by_keys(raw_conversations, affected_ids.toDF("id")).filter(
                ~is_after_cutoff
            )
        )
        staged_messages = default.stage_messages(
            get_all_versions(filter_by_keys(messages, affected_ids)).filter(
                ~is_after_cutoff
            )
        )
        cutoff_facts = default.build_facts(
            staged_conversations,
            default.find_first_messages(staged_messages),
            self.roster,
            self.targets,
        )
        current_facts = self.conversations.read(among=affected_ids).drop("version")
        return (
            self._recounted(self.agent_weeks.read(), current_facts, cutoff_facts)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, "is_touched")
        )

    def _message_changes(self, batch_id: int, raw_events: DataFrame) -> DataFrame:
        """Return new and updated messages. Corrections also emit the superseded row, flagged as deleted."""
        existing = self.messages.versions(
            batch_id - 1, raw_events.select(col("id").alias("event_id"))
        )
        incoming = default.filter_human_messages(raw_events).select(
            "event_id", *_MESSAGE_COLUMNS, load_order()
        )
        versions = existing.withColumn(DELETED_COLUMN, lit(True)).unionByName(
            incoming.withColumn(DELETED_COLUMN, lit(False))
        )
        message = struct(
            "version", DELETED_COLUMN, struct(*_MESSAGE_COLUMNS).alias("evidence")
        )
        latest, stored = col("winner"), col("stored")
        return (
            versions.groupBy("event_id")
            .agg(
                F.max(message).alias("winner"),
                F.max(when(col(DELETED_COLUMN), message)).alias("stored"),
            )
            .filter(~latest[DELETED_COLUMN])
            .select(
                "event_id",
                inline(
                    array(
                        latest, when(stored["evidence"] != latest["evidence"], stored)
                    )
                ),
            )
            .filter(col(DELETED_COLUMN).isNotNull())
            .select("event_id", "evidence.*", "version", DELETED_COLUMN)
        )

    def _touched(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Return each affected conversation's `old` fact row and `latest` version.

        `gained` and `lost` hold the first-message times among its added and deleted messages, respectively.
        """
        staged = struct(*changes.select("staged.*").columns).alias("staged")
        stored = self.conversations.read(
            batch_id - 1, changes.select("conversation_id")
        )

        def aggregate_first_message_times(condition: Column) -> Column:
            return struct(
                *named(
                    {
                        name: F.min(when(condition, col(name)))
                        for name in _FIRST_MESSAGE_TIME_COLUMNS
                    }
                )
            )

        return (
            stored.select("conversation_id", staged, struct("*").alias("old"))
            .unionByName(changes, allowMissingColumns=True)
            .groupBy("conversation_id")
            .agg(
                F.max("old").alias("old"),
                max_by("staged", "staged.version").alias("latest"),
                aggregate_first_message_times(~col(DELETED_COLUMN)).alias("gained"),
                aggregate_first_message_times(col(DELETED_COLUMN)).alias("lost"),
            )
        )

    def _new_facts(
        self, batch_id: int, affected: DataFrame, deleted_messages: DataFrame
    ) -> DataFrame:
        """Recompute the affected facts, keeping stored first-message times unless an added message is earlier.

        Message history is read only when a first message is in `deleted_messages`, which avoids rescanning very
        large conversations on every batch.
        """
        old_fact = col("old")
        added_times = col("gained")
        deleted_times = col("lost")
        first_user_col, first_admin_col = _FIRST_MESSAGE_TIME_COLUMNS
        is_first_message_deleted = is_true(
            (deleted_times[first_user_col] == old_fact[first_user_col])
            | (deleted_times[first_admin_col] == old_fact[first_admin_col])
        )
        retained = affected.filter(~is_first_message_deleted).withColumns(
            {name: old_fact[name] for name in _FIRST_MESSAGE_TIME_COLUMNS}
        )
        to_recompute = affected.filter(is_first_message_deleted)

        # A struct join key also matches rows with a null event ID.
        join_key = struct(*self.messages.keys).alias("key")
        stored_messages = self.messages.read(
            batch_id - 1, to_recompute.select("conversation_id")
        )
        remaining_messages = stored_messages.select("*", join_key).join(
            deleted_messages.select(join_key), "key", "left_anti"
        )
        recomputed = to_recompute.join(
            default.find_first_messages(remaining_messages), "conversation_id", "left"
        )

        first_message_times = {
            name: least(name, added_times[name]) for name in _FIRST_MESSAGE_TIME_COLUMNS
        }
        updated = retained.unionByName(recomputed).select(
            "conversation_id", "latest.*", *named(first_message_times)
        )
        return default.derive_facts(updated, self.roster, self.targets)

    def _recounted(
        self, counts: DataFrame, old_facts: DataFrame, new_facts: DataFrame
    ) -> DataFrame:
        """Subtract `old_facts` from the counts and add `new_facts`. `is_touched` flags groups present in either."""
        keys = self.agent_weeks.keys
        signed_facts = new_facts.withColumn("sign", lit(1)).unionByName(
            old_facts.withColumn("sign", lit(-1))
        )
        deltas = (
            default.get_dated_team_facts(signed_facts)
            .groupBy(*keys, "sign")
            .agg(*named(default.counts()))
        )
        sums = {
            name: F.sum(col(name) * coalesce("sign", lit(1)))
            for name in default.COUNT_COLUMNS
        }
        return (
            deltas.unionByName(counts, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*named(sums), (count("sign") > 0).alias("is_touched"))
            .withColumn(DELETED_COLUMN, col("conversations") == 0)
        )


def _extract_conversation_changes(
    raw_conversations: DataFrame, messages: DataFrame
) -> DataFrame:
    """Extract all conversation changes from a batch so that later steps do not rescan it.

    Each incoming conversation version yields a row with its `staged` columns. The other rows hold first-message
    times: one row per conversation for all added messages, and one row with the `event_id` per deleted message.
    """
    staged = struct(*default.staged_columns(load_order())).alias("staged")
    deleted_id = when(col(DELETED_COLUMN), col("event_id")).alias("event_id")
    linked_messages = messages.dropna(subset=["conversation_id"])
    first_message_times = linked_messages.groupBy(
        "conversation_id", DELETED_COLUMN, deleted_id
    ).agg(*named(default.first_message_aggregates()))
    return raw_conversations.select(
        col("id").alias("conversation_id"), staged
    ).unionByName(first_message_times, allowMissingColumns=True)


def compare_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `agent_weeks` snapshots and return the team's refreshed weekly counts with a `changed` flag."""

    def sum_counts(is_after: bool) -> Column:
        in_snapshot = col("is_after") == is_after
        return struct(
            *(
                coalesce_zero(F.sum(when(in_snapshot, col(name)))).alias(name)
                for name in default.COUNT_COLUMNS
            )
        )

    snapshots = before.withColumn("is_after", lit(False)).union(
        after.withColumn("is_after", lit(True))
    )
    weeks = snapshots.groupBy("week_start").agg(
        sum_counts(False).alias("before"), sum_counts(True).alias("after")
    )
    return weeks.select(
        "week_start",
        "after.*",
        col("before.conversations").alias("conversations_before"),
        (col("before") != col("after")).alias("changed"),
    )


@job
def weekly_marts_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Targets = DEFAULTS,
    recent: timedelta = timedelta(days=14),
) -> DataFrame:
    """Refresh the stored facts and weekly counts, and report which weeks the latest loads changed.

    Weeks are compared with their state at a cutoff, `recent` before the latest conversation batch. Pending loads
    up to the cutoff are applied first, as a separate increment.
    """
    desk = HelpDesk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    model = IncrementalModel(warehouse, "refreshed", desk.roster, targets)
    tables = {"raw_conversations": desk.conversations, "raw_parts": desk.events}
    latest_batch_times = [
        time_range[1]
        for raw_df in tables.values()
        if (time_range := get_batch_time_range(raw_df))
    ]
    if not latest_batch_times:
        return compare_weeks(model.agent_weeks.read(), model.agent_weeks.read())

    cutoff = latest_batch_times[0] - recent
    applied = LoadLedger(warehouse, "refreshed_increments").catch_up(
        tables, [cutoff, max(latest_batch_times)], model.apply
    )
    applied_through_cutoff = [
        increment for increment in applied if increment.through <= cutoff
    ]
    # A snapshot exists at the cutoff unless an earlier run had already advanced past it.
    if applied_through_cutoff and applied_through_cutoff[-1] == (
        len(applied_through_cutoff) - 1,
        cutoff,
    ):
        before = model.agent_weeks.read(applied_through_cutoff[-1].number)
    else:
        before = model.counts_at(cutoff, *tables.values())
    return compare_weeks(before, model.agent_weeks.read())
