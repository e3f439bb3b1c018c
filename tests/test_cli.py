"""Test the CLI using the shared test SparkSession."""

import pytest

from deskpulse import Band, HelpDesk, Targets
from deskpulse.catalog import get_all_jobs
from deskpulse.cli import main
from tests.checks import assert_rows_equal
from tests.desks import Desk, at


@pytest.fixture
def data_dir(tmp_path):
    desk = Desk()
    desk.conversation("1")
    desk.message("1", "user", at())
    desk.message("1", "admin", at(400))
    return desk.save(tmp_path / "data")


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_uses_custom_targets_and_writes_result(
    data_dir, tmp_path, warehouse, capsys
):
    targets_path = tmp_path / "targets.toml"
    targets_path.write_text(
        "sla_seconds = 600\nsla_band = { green = 90, amber = 80 }\n"
    )
    assert Targets.from_toml(targets_path) == Targets(
        sla_seconds=600, sla_band=Band(90, 80)
    )

    main(
        [
            "run",
            "agent_weekly_kpis",
            "--data",
            data_dir,
            "--output",
            warehouse.root,
            "--targets",
            str(targets_path),
        ]
    )
    assert "Agent A" in capsys.readouterr().out
    for table in ("default_agent_weeks", "results/agent_weekly_kpis"):
        assert_rows_equal(warehouse.read(table).select("sla_pct"), [(100.0,)])


def test_run_rejects_unused_input_files(data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_tags", "--data", data_dir, "--events-csv", "events.csv"])
    assert "does not read" in capsys.readouterr().err


def test_follow_processes_existing_landing_files(
    spark, data_dir, tmp_path, warehouse, capsys
):
    landing_dir = str(tmp_path / "landing")
    HelpDesk(spark, data_dir).events.write.parquet(f"{landing_dir}/raw_parts/today")
    main(
        [
            "follow",
            "live_breaches",
            "--data",
            data_dir,
            "--landing",
            landing_dir,
            "--output",
            warehouse.root,
        ]
    )
    assert "answered_late" in capsys.readouterr().out
