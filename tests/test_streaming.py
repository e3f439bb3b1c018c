"""Tests for streaming jobs: restart recovery, out-of-order data and intermediate results."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from deskpulse import HelpDesk
from deskpulse.sources.warehouse import run_concurrently
from deskpulse.streaming.activity_sessions import ActivitySessions
from deskpulse.streaming.low_ratings import LowRatingAlerts
from deskpulse.streaming.message_volume import MessageVolume
from deskpulse.streaming.orphan_events import OrphanEvents
from deskpulse.streaming.sla_breaches import SlaBreaches
from deskpulse.streaming.weekly_kpis import WeeklyKpis
from tests.checks import assert_rows_equal, run_sql_definition, stopping_at
from tests.desks import Desk, at, make_party_json, rated

# (job class, SQL definition of the expected result, last table written in each micro-batch)
JOBS = [
    (WeeklyKpis, "stream_weekly_kpis", "agent_weeks"),
    (SlaBreaches, "stream_sla_breaches", "list"),
    (MessageVolume, "stream_message_volume", "hours"),
    (ActivitySessions, "stream_activity_sessions", "sessions"),
    (OrphanEvents, "stream_orphan_events", "findings"),
    (LowRatingAlerts, "stream_low_rating_alerts", "alerts"),
]


def land_and_process(job, get_feed_df):
    """Append one DataFrame per feed to the landing directory, run a new query, and return the persisted result."""
    landing_dir = job.warehouse.path(f"{job.name}_inbox")
    for feed in job.feeds:
        get_feed_df(feed).write.mode("append").parquet(f"{landing_dir}/{feed}")
    job.start(job.read_feeds(landing_dir)).awaitTermination()
    return job.result()


@pytest.fixture
def after(spark, tmp_path_factory, warehouse):
    """Provide a function that processes one more delivery and returns the job's updated result."""

    def process_delivery(job_type, source_data):
        desk = HelpDesk(spark, source_data.save(tmp_path_factory.mktemp("delivery")))
        return land_and_process(job_type(desk, warehouse), desk.table)

    return process_delivery


@pytest.mark.parametrize(("job_type", "definition", "last_table"), JOBS)
def test_recovers_from_mid_batch_failure(
    spark, awkward_dir, warehouse, job_type, definition, last_table
):
    desk = HelpDesk(spark, awkward_dir)
    with stopping_at(f"{last_table}/batches-1-1"):
        job_type(desk, warehouse).replay()
    assert_rows_equal(
        job_type(desk, warehouse).replay(),
        run_sql_definition(definition, awkward_dir).fetchall(),
    )


def test_handles_out_of_order_and_duplicate_deliveries(spark, awkward_dir, warehouse):
    desk = HelpDesk(spark, awkward_dir)

    def read_hash_buckets(buckets, feed):
        return desk.table(feed).filter(
            pmod(F.hash("_sdc_sequence"), lit(4)).isin(buckets)
        )

    def check_job(job_type, definition, _last_table):
        for buckets in ([3, 1], [2], [0, 1]):
            result_df = land_and_process(
                job_type(desk, warehouse), partial(read_hash_buckets, buckets)
            )
        assert_rows_equal(
            result_df, run_sql_definition(definition, awkward_dir).fetchall()
        )

    run_concurrently(spark, *(partial(check_job, *case) for case in JOBS))


def test_replay_ingests_new_source_rows(spark, tmp_path, warehouse):
    source_data = Desk()
    for conversation_id in "12":
        source_data.conversation(conversation_id, conversation_rating=rated(1))
        df = LowRatingAlerts(
            HelpDesk(spark, source_data.save(tmp_path / conversation_id)), warehouse
        ).replay(deliveries=1)
    assert_rows_equal(df.select("conversation_id"), [("1",), ("2",)])


def test_replay_ingests_late_row_with_lower_sequence_number(spark, tmp_path, warehouse):
    source_data = Desk()
    for count, sequence in enumerate([10, 5], 1):
        source_data.message(
            "1", "user", at(), _sdc_sequence=sequence, _sdc_batched_at=at()
        )
        df = MessageVolume(
            HelpDesk(spark, source_data.save(tmp_path / str(count))), warehouse
        ).replay(deliveries=1)
        assert_rows_equal(df, [(at(), "user", count, 1)])


def test_response_within_sla_writes_no_breach_records(after, warehouse):
    source_data = Desk()
    source_data.message("1", "user", at())
    source_data.message("1", "admin", at(300))
    assert_rows_equal(after(SlaBreaches, source_data), [])
    assert warehouse.read("live_breaches_list/batches-0-0").isEmpty()


def test_extending_session_counts_only_new_ids(after, warehouse):
    initial_batch, extension_batch = Desk(), Desk()
    for i in range(50):
        initial_batch.event(str(i), "Close", at(1000 * i), id=f"e{i}")
    extension_batch.event("7", "Close", at(-1799), id="new")
    extension_batch.event("7", "Close", at(50_000), id="e7")

    after(ActivitySessions, initial_batch)
    assert_rows_equal(
        after(ActivitySessions, extension_batch), [(101, at(-1799), at(50_000), 51, 50)]
    )
    assert_rows_equal(
        warehouse.read("live_activity_counted/batches-1-1").select("member"), [("new",)]
    )


def test_sla_breach_is_emitted_then_retracted_by_late_arriving_response(after):
    initial_batch = Desk()
    past_deadline_batch = Desk()
    response_batch = Desk()
    initial_batch.message("1", "user", at())
    initial_batch.event("2", "Close", at(300))
    past_deadline_batch.event("2", "Close", at(301))
    response_batch.message("1", "admin", at(200))

    assert_rows_equal(after(SlaBreaches, initial_batch), [])
    assert_rows_equal(
        after(SlaBreaches, past_deadline_batch), [("1", at(), None, 301, "waiting")]
    )
    assert_rows_equal(after(SlaBreaches, response_batch), [])


def test_late_arriving_event_merges_two_sessions(after):
    first_batch, late_batch = Desk(), Desk()
    first_batch.event("1", "Close", at(), id="a")
    first_batch.event("2", "Close", at(1800), id="b")
    late_batch.event("2", "Close", at(900), id="c")

    assert_rows_equal(
        after(ActivitySessions, first_batch),
        [(101, at(), at(), 1, 1), (101, at(1800), at(1800), 1, 1)],
    )
    assert_rows_equal(
        after(ActivitySessions, late_batch), [(101, at(), at(1800), 3, 2)]
    )


def test_orphan_is_retracted_if_conversation_is_batched_within_grace_period(after):
    events, conversations = Desk(), Desk()
    for conversation_id, delay in (("in time", 0), ("late", 1)):
        events.message(conversation_id, "user", at(), _sdc_batched_at=at())
        conversations.conversation(conversation_id, _sdc_batched_at=at(delay, days=1))

    assert_rows_equal(
        after(OrphanEvents, events).select("status"), [("missing",), ("missing",)]
    )
    assert_rows_equal(
        after(OrphanEvents, conversations), [("late", "late", at(), at(1, days=1), 1)]
    )


def test_low_rating_alerts_once_per_conversation(after, warehouse):
    first_batch, second_batch = Desk(), Desk()
    first_batch.conversation("1", conversation_rating=rated(2, "slow"))
    second_batch.conversation(
        "1",
        conversation_rating=rated(1),
        assignee=make_party_json(102),
        _sdc_sequence=9,
    )

    for batch in (first_batch, second_batch):
        assert_rows_equal(
            after(LowRatingAlerts, batch), [("1", 101, "Agent A", 2, "slow", at(1))]
        )
    assert warehouse.read("live_low_ratings_alerts/batches-1-1").isEmpty()
