"""Incremental jobs match a full rebuild regardless of batch boundaries or interruptions."""

from datetime import timedelta

import pytest

from deskpulse import HelpDesk
from deskpulse.jobs.refresh import IncrementalModel, weekly_marts_incremental_refresh
from deskpulse.jobs.upsert import ConversationStore, conversations_upsert
from deskpulse.plans import default
from tests.checks import (
    assert_rows_equal,
    run_sql_definition,
    inspecting_plans,
    settings,
    stopping_at,
)
from tests.desks import Desk, at, make_party_json


def test_upsert_resumes_after_failure_and_is_idempotent(spark, awkward_dir, warehouse):
    raw_df = HelpDesk(spark, awkward_dir).conversations
    store = ConversationStore(warehouse)
    expected = run_sql_definition("conversations_upsert", awkward_dir).fetchall()

    with stopping_at("increments/batches-2-2"):
        conversations_upsert(spark, awkward_dir, warehouse.root, increments=7)
    assert store.ledger.last().number == 1
    for _ in range(2):
        assert_rows_equal(
            conversations_upsert(spark, awkward_dir, warehouse.root, increments=2),
            expected,
        )
    assert store.ledger.last().number == 3
    assert_rows_equal(store.quarantine.read(), raw_df.filter("id IS NULL").collect())

    store.apply(4, raw_df)
    assert_rows_equal(store.read(), expected)


@pytest.mark.parametrize(
    "stop", ["conversations/batches-1-1", "increments/batches-1-1"]
)
def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, warehouse, stop
):
    expected = run_sql_definition(
        "weekly_marts_incremental_refresh", awkward_dir
    ).fetchall()
    with stopping_at(stop):
        weekly_marts_incremental_refresh(spark, awkward_dir, warehouse.root)
    for _ in range(2):
        assert_rows_equal(
            weekly_marts_incremental_refresh(spark, awkward_dir, warehouse.root),
            expected,
        )


def test_refresh_picks_up_late_rows_when_one_table_is_ahead(spark, tmp_path, warehouse):
    builder = Desk()
    for key, day in (("old", 0), ("recent", 10), ("newest", 20)):
        builder.conversation(key, _sdc_batched_at=at(days=day))
    builder.message("old", "admin", at(), id="moves", _sdc_batched_at=at())
    builder.message(
        "recent", "admin", at(), id="moves", _sdc_batched_at=at(7200, days=20)
    )
    first_df = weekly_marts_incremental_refresh(
        spark, builder.save(tmp_path / "first"), warehouse.root
    )
    assert_rows_equal(first_df, [(at().date(), 3, 0, 0, 1, 0, 1, True)])

    builder.conversation("behind the events", _sdc_batched_at=at(3600, days=20))
    builder.message("newest", "admin", at(), _sdc_batched_at=at(7200, days=20))
    builder.conversation(
        "in an old batch", created_at=at(days=7), _sdc_batched_at=at(days=1)
    )
    second_df = weekly_marts_incremental_refresh(
        spark, builder.save(tmp_path / "second"), warehouse.root
    )
    assert_rows_equal(
        second_df,
        [
            (at().date(), 4, 0, 0, 2, 0, 1, True),
            (at(days=7).date(), 1, 0, 0, 0, 0, 1, False),
        ],
    )


def test_refresh_with_changed_recent_window_matches_full_rebuild(
    spark, awkward_dir, warehouse
):
    expected = run_sql_definition(
        "weekly_marts_incremental_refresh", awkward_dir
    ).fetchall()
    weekly_marts_incremental_refresh(
        spark, awkward_dir, warehouse.root, recent=timedelta(days=999)
    )
    assert_rows_equal(
        weekly_marts_incremental_refresh(spark, awkward_dir, warehouse.root), expected
    )


def test_batch_rewrites_only_affected_weeks(spark, tmp_path, warehouse):
    builder = Desk()
    for week, key in enumerate(
        ["untouched", "leaves", "moves", "loses reply", "gains reply"]
    ):
        builder.conversation(key, created_at=at(days=7 * week))
    builder.message("gains reply", "user", at())
    cutoff_sequence = builder.message("loses reply", "admin", at(60), id="reply")[
        "_sdc_sequence"
    ]
    builder.message("gains reply", "admin", at(60), id="reply")
    builder.conversation("leaves", created_at=at(days=7), assignee=make_party_json(900))
    builder.conversation("moves", created_at=at(days=28))
    desk = HelpDesk(spark, builder.save(tmp_path))

    model = IncrementalModel(warehouse, "model", desk.roster)
    for batch, batch_filter in enumerate(
        f"_sdc_sequence {operator} {cutoff_sequence}" for operator in ("<=", ">")
    ):
        model.apply(
            batch,
            desk.conversations.filter(batch_filter),
            desk.events.filter(batch_filter),
        )

    weeks = [at(days=7 * week).date() for week in range(5)]
    assert_rows_equal(model.facts(), default.load_facts(desk).collect())
    assert_rows_equal(
        model.agent_weeks.read().select(
            "week_start", "conversations", "replied", "within_sla"
        ),
        [(weeks[0], 1, 0, 0), (weeks[3], 1, 0, 0), (weeks[4], 2, 1, 1)],
    )
    assert {
        row.week_start
        for row in warehouse.read("model_agent_weeks/batches-1-1").collect()
    } == set(weeks[1:])


def test_late_arriving_conversation_excludes_unlinked_messages(
    spark, tmp_path, warehouse
):
    builder = Desk()
    for batch, key in enumerate(["1", None]):
        for sender in ("user", "admin"):
            builder.message(key, sender, at(), id=sender, _sdc_table_version=batch)
    builder.conversation("1", _sdc_table_version=2)
    desk = HelpDesk(spark, builder.save(tmp_path))

    model = IncrementalModel(warehouse, "model", desk.roster)
    for batch in range(3):
        batch_filter = f"_sdc_table_version = {batch}"
        model.apply(
            batch,
            desk.conversations.filter(batch_filter),
            desk.events.filter(batch_filter),
        )
    assert_rows_equal(
        model.facts().select("conversation_id", "first_user_at", "has_reply"),
        [("1", None, False)],
    )


def test_batch_scans_conversations_and_stored_messages_once(spark, tmp_path, warehouse):
    builder = Desk()
    for batch in range(2):
        builder.conversation("1", _sdc_table_version=batch)
        builder.message(
            "1", "admin", at(batch), id="corrected", _sdc_table_version=batch
        )
    desk = HelpDesk(spark, builder.save(tmp_path))

    model = IncrementalModel(warehouse, "model", desk.roster)
    for batch in range(2):
        batch_filter = f"_sdc_table_version = {batch}"
        plans = []
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "2000"}
        ), inspecting_plans(plans.append):
            model.apply(
                batch,
                desk.conversations.filter(batch_filter),
                desk.events.filter(batch_filter),
            )
        for table in (
            "raw_conversations.parquet",
            f"model_messages/batches-{batch}-{batch}",
        ):
            assert "".join(plans).count(table) == 1


def test_first_reply_is_recomputed_after_message_updates(spark, tmp_path, warehouse):
    builder = Desk()
    for key in ("1", "2", "2", None):
        builder.conversation(key, _sdc_table_version=0)
    batches = [
        [
            ("1", "a", 1),
            ("1", "b", 2),
            ("1", "c", 3),
            ("2", None, 1),
            ("2", "d", 5),
            ("2", "e", 5),
            (None, "f", 0),
        ],
        [("1", "a", 9), ("1", "a", 9), ("1", "b", None), ("2", None, 7)],
        [("1", "g", 4), (None, "c", 3), ("1", "d", 5)],
        [],
        [("2", "e", 8), ("1", "g", 10), ("1", "d", 11)],
    ]
    for batch, messages in enumerate(batches):
        for key, event_id, second in messages:
            builder.message(
                key,
                "admin",
                None if second is None else at(second),
                id=event_id,
                _sdc_table_version=batch,
            )
    desk = HelpDesk(spark, builder.save(tmp_path))

    model = IncrementalModel(warehouse, "model", desk.roster)
    for batch, (reply_seconds_1, reply_seconds_2) in enumerate(
        [(1, 1), (3, 5), (4, 5), (4, 5), (9, 7)]
    ):
        batch_filter = f"_sdc_table_version = {batch}"
        model.apply(
            batch,
            desk.conversations.filter(batch_filter),
            desk.events.filter(batch_filter),
        )
        replies_df = model.facts().select("conversation_id", "first_admin_at")
        assert_rows_equal(
            replies_df,
            [("1", at(reply_seconds_1)), ("2", at(reply_seconds_2)), (None, None)],
        )
