"""Test the CSV export pipeline from parsing to the dashboard's JSON report. The malformed records are synthetic."""

import json
from pathlib import Path

import pytest

from deskpulse import HelpDesk
from deskpulse.jobs.ingest import conversations_csv_ingest
from deskpulse.jobs.report_export import dashboard_report_export
from deskpulse.sources import exports
from tests.checks import assert_rows_equal, run_sql_definition, settings
from tests.desks import Desk, make_csv_record, rated


def write_csv(directory, export, records):
    directory.mkdir()
    header = ",".join(export.field_names).upper()
    (directory / "export.csv").write_text(
        "\n".join([header, *records, ""]), encoding="utf-8", newline=""
    )
    return str(directory)


def read_json(directory):
    return [
        json.loads(line)
        for part in Path(directory).glob("*.json")
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.mark.parametrize(
    "export", [exports.CONVERSATIONS, exports.EVENTS], ids=lambda export: export.table
)
def test_file_and_table_sources_load_same_rows(spark, sample_dir, tmp_path, export):
    help_desk = HelpDesk(spark, sample_dir)
    path = write_csv(
        tmp_path / "csv",
        export,
        [row.csv_text for row in help_desk.table(export.table).collect()],
    )
    from_files, from_table = (
        exports.load(help_desk, export, source).drop("record_id")
        for source in (path, None)
    )
    assert_rows_equal(from_files, from_table.collect())
    assert_rows_equal(
        from_files.groupBy("status").count(),
        from_table.groupBy("status").count().collect(),
    )


def make_record_with_priority(conversation_id, priority_field):
    return ",".join([str(conversation_id), *[""] * 8, priority_field, *[""] * 8])


def test_csv_with_multiline_fields_is_split_across_partitions(spark, tmp_path):
    embedded_record = make_record_with_priority(0, "inside")
    values = [
        "plain",
        'a "b"\nc',
        "\n",
        "x\r\n\n,\n",
        f"a\n{embedded_record}\nb",
        "long\n" * 1000,
    ]
    expected = [(str(i), values[i % 6 if i < 12 else i % 5]) for i in range(300)]
    records = [
        make_record_with_priority(key, make_csv_record([value]))
        for key, value in expected
    ]
    path = write_csv(tmp_path / "csv", exports.CONVERSATIONS, records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        rows = exports.parse_files(spark, path, exports.CONVERSATIONS).collect()
    assert_rows_equal([(row.conversation_id, row.priority) for row in rows], expected)
    assert len({row.record_id for row in rows}) == 300
    assert len({row.record_id >> 33 for row in rows}) > 3


def test_malformed_quotes_do_not_corrupt_adjacent_records(spark, tmp_path):
    malformed = [
        make_record_with_priority(1, field)
        for field in ('pri"ority', '"pri"ority', '"unclosed')
    ]
    valid = [
        make_record_with_priority(2, field)
        for field in ("plain", '"quoted"', '"two\nlines"')
    ]
    # This record's last line and the next copy's first line would also form a record with the expected field count.
    ambiguous = "," * 17 + '"' + "," * 17 + '\n"'
    records = [
        record for bad_record in malformed for record in (bad_record, *valid)
    ] + [ambiguous] * 3
    path = write_csv(
        tmp_path / "csv", exports.CONVERSATIONS, [f"{record}\r" for record in records]
    )

    from_file = (
        exports.parse_files(spark, path, exports.CONVERSATIONS)
        .drop("record_id")
        .collect()
    )
    records_df = spark.createDataFrame(
        list(enumerate(records)), "record_id long, csv_text string"
    )
    assert_rows_equal(
        from_file,
        exports.parse_records(records_df, exports.CONVERSATIONS)
        .drop("record_id")
        .collect(),
    )
    assert sorted(row.csv_text for row in from_file if row.status != "ok") == sorted(
        malformed
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_ingest_quarantines_invalid_records_and_is_idempotent(
    spark, tmp_path, warehouse, from_files
):
    def make_record(created_at):
        return make_csv_record(
            [
                " 0042.0",
                "conversation",
                created_at,
                *[None] * 8,
                '{\n"remark": "é, \\""}',
                *[None] * 6,
            ]
        )

    records = [
        make_record("2025-01-06 01:00:00+02:00"),
        make_record("yesterday"),
        "1,2,3",
        make_record("") + ",extra",
    ]
    desk = Desk()
    for text in records:
        desk.export("export_conversations", text)
    path = (
        write_csv(tmp_path / "csv", exports.CONVERSATIONS, records)
        if from_files
        else None
    )

    for _ in range(2):
        conversations_csv_ingest(spark, desk.save(tmp_path), warehouse.root, path)

    (accepted,) = warehouse.read("export_conversations_records/status=ok").collect()
    assert (accepted.conversation_id, str(accepted.created_at)) == (
        "42",
        "2025-01-05 23:00:00",
    )
    assert accepted.conversation_rating == '{\n"remark": "é, \\""}'
    quarantine = spark.table("export_conversations_quarantine").drop("record_id")
    assert_rows_equal(
        quarantine,
        zip(["bad_time", "malformed", "malformed"], records[1:], strict=True),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_report_matches_dashboard_sql_on_accepted_records(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    desk = Desk(dict(HelpDesk(spark, data_dir).roster.collect()))
    conversations = run_sql_definition(
        "conversations_csv_ingest",
        data_dir,
        "* EXCLUDE (record_id, status)",
        "status = 'ok'",
    )
    for values in conversations.fetchall():
        desk.conversation(**dict(zip(conversations.columns, values, strict=True)))
    for _, _, key, event_time, event_type, author_type in run_sql_definition(
        "events_csv_ingest", data_dir, where="status = 'ok'"
    ).fetchall():
        desk.event(
            key, event_type, event_time, author=json.dumps({"type": author_type})
        )
    raw_dir = desk.save(tmp_path)

    def collect_by_week(name, column, order_by):
        return dict(
            run_sql_definition(name, raw_dir)
            .aggregate(f"week_start, list({column} ORDER BY {order_by})")
            .fetchall()
        )

    weekly_lookups = [
        collect_by_week("rating_distribution", "ratings", "stars"),
        collect_by_week("dashboard_agent_weeks", "conv", "agent_id"),
        collect_by_week("top_tag_trends", "tag_name", "tag_rank"),
        collect_by_week("top_tag_trends", "occurrences", "tag_rank"),
    ]
    weeks = run_sql_definition("dashboard_team_weeks", raw_dir).fetchall()
    assert_rows_equal(
        dashboard_report_export(spark, data_dir),
        [(*week, *(lookup[week[0]] for lookup in weekly_lookups)) for week in weeks],
    )


def test_json_report_preserves_nulls_and_accents_and_overwrites_output(
    spark, awkward_dir, tmp_path, warehouse
):
    desk = Desk({101: "Agent É", 102: "Agent B"})
    desk.conversation("1", conversation_rating=rated(5))
    desk.export_all()
    dashboard_report_export(spark, awkward_dir, warehouse.root)
    (report_row,) = dashboard_report_export(
        spark, desk.save(tmp_path), warehouse.root
    ).collect()

    (week,) = read_json(warehouse.path("report/weeks"))
    active_agent, idle_agent = week["agents"]
    assert (week["week_label"], week["stars"], week["tags"]) == (
        "30 déc – 5 jan 2025",
        [0, 0, 0, 0, 1],
        [],
    )
    assert (
        active_agent["agent_name"],
        active_agent["csat"],
        active_agent["frt_pct"],
    ) == ("Agent É", 100, None)
    assert (idle_agent["conv"], idle_agent["score"]) == (0, None)
    assert report_row.top_tags == report_row.tag_counts == []

    (heatmap,) = read_json(warehouse.path("report/heatmap"))
    assert (heatmap["days"][0], heatmap["hours"]) == ("Lun", list(range(7, 19)))
    assert heatmap["conversations"] == [[0, 0, 1] + [0] * 9] + [[0] * 12] * 6
