"""Rows and columns that cannot affect the result are pruned before shuffles."""

import pytest

from deskpulse.analytics.customers import repeat_contact_rate
from deskpulse.analytics.lifecycle import resolution_times
from tests.checks import inspecting_plans, settings, measure_shuffle
from tests.desks import Desk, at, make_party_json, make_tags_json


@pytest.fixture
def cost(spark, tmp_path_factory):
    """Return a function that measures a job's shuffle volume with automatic broadcast joins disabled."""

    def measure(job, builder, **options):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return measure_shuffle(
                lambda: job(spark, builder.save(tmp_path_factory.mktemp("desk"))),
                **options
            )

    return measure


def test_tags_outside_repeat_contact_window_add_no_shuffled_rows(cost):
    def make_desk(tags):
        builder = Desk()
        for i in range(5):
            builder.conversation(
                str(i), created_at=at(days=8 * i), tags=make_tags_json(*tags)
            )
            builder.message(str(i), "user", at())
        return builder

    assert (
        cost(repeat_contact_rate, make_desk("ABCDEF"))
        == cost(repeat_contact_rate, make_desk(""))
        > 0
    )


def test_non_customer_author_ids_are_not_shuffled(cost):
    def make_desk(bot_id):
        builder = Desk()
        builder.conversation("1")
        builder.message("1", "user", at())
        builder.message("1", "bot", at(), author=make_party_json(bot_id, "bot"))
        return builder

    short_id_bytes, long_id_bytes = (
        cost(repeat_contact_rate, make_desk("7" * digits), metric="dataSize")
        for digits in (1, 1000)
    )
    assert short_id_bytes == long_id_bytes > 0


def test_earlier_customer_messages_are_not_shuffled_after_conversation_join(cost):
    def make_desk(num_earlier_messages):
        builder = Desk()
        builder.conversation("1")
        builder.event("1", "Close", at(600))
        for second in range(num_earlier_messages + 1):
            builder.message("1", "user", at(second))
        return builder

    # Each message is shuffled twice: once to deduplicate to its latest version and once for the join.
    assert (
        cost(resolution_times, make_desk(100)) - cost(resolution_times, make_desk(0))
        == 2 * 100
    )


def test_resolution_times_scans_conversations_once(spark, awkward_dir):
    plans = []
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), inspecting_plans(plans.append):
        resolution_times(spark, awkward_dir)
    assert "".join(plans).count("raw_conversations.parquet") == 1
