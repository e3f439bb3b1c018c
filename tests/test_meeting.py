"""Test the meeting report's rules on both sides of each threshold."""

from datetime import date, timedelta

from deskpulse.plans import meeting
from tests.checks import assert_rows_equal

BASELINE_WEEK = {
    "conv": 100,
    "rated": 30,
    "prio": 0,
    "csat_pos": 72,
    "avg_score": 4.0,
    "frt_pct": 50,
    "med_frt": 4.0,
}


def monday(week_offset):
    return date(2025, 1, 6) + timedelta(weeks=week_offset)


def make_team_weeks(spark, overrides_by_week):
    rows = [
        (monday(week), *(BASELINE_WEEK | overrides).values())
        for week, overrides in overrides_by_week.items()
    ]
    return spark.createDataFrame(rows, ["week_start", *BASELINE_WEEK])


def test_insights(spark):
    weeks = {
        0: {"csat_pos": 77, "frt_pct": 38},
        1: {"conv": 110, "csat_pos": 68},
        2: {"csat_pos": 78},
        9: {"conv": 111, "csat_pos": 67, "frt_pct": 37},
    }
    expected = [
        (monday(2), "csat_high", "praise", 78.0),
        (monday(9), "volume_up", "alert", 11.0),
        (monday(9), "csat_low", "alert", 67.0),
        (monday(9), "sla_low", "alert", 37.0),
    ]
    assert_rows_equal(meeting.find_insights(make_team_weeks(spark, weeks)), expected)


def test_missed_targets(spark):
    weeks = {
        0: {"csat_pos": 70, "frt_pct": 40, "med_frt": 8.0, "prio": 18},
        1: {"csat_pos": 69, "frt_pct": 39, "med_frt": 8.1, "prio": 19},
    }
    misses = {
        "csat_below_target": 69.0,
        "sla_below_target": 39.0,
        "slow_median": 8.1,
        "many_priority": 19.0,
    }
    expected = [
        (monday(0), "all_clear", None),
        *((monday(1), *miss) for miss in misses.items()),
    ]
    assert_rows_equal(
        meeting.find_missed_targets(make_team_weeks(spark, weeks)), expected
    )


def test_kpi_cards(spark):
    weeks = {
        0: {"rated": 15, "avg_score": 4.2},
        3: {"conv": 101, "rated": 15, "avg_score": 3.8},
    }
    cards_df = meeting.build_kpi_cards(make_team_weeks(spark, weeks))
    assert_rows_equal(
        cards_df.select("volume_delta", "low_rating_rate", "score_band", "is_latest"),
        [(None, False, "green", False), (1, True, "red", True)],
    )


def test_trailing_window_contains_latest_observed_weeks(spark):
    weeks = {0: {}, 1: {"conv": 101, "csat_pos": 71}, 5: {"conv": 102, "csat_pos": 71}}
    charts_df = meeting.build_trailing_weeks(make_team_weeks(spark, weeks), length=2)
    latest_df = charts_df.filter(charts_df.selected_week == monday(5)).select(
        "week_start", "weeks_back", "under_strain"
    )
    assert_rows_equal(latest_df, [(monday(5), 0, False), (monday(1), 1, True)])


def test_agent_week_over_week_changes(spark):
    rows = [
        (monday(0), 1, 5, 80, 4.1, None, 6.0),
        (monday(1), 1, 4, 80, 4.3, 50, 5.9),
        (monday(2), 1, 0, None, None, None, None),
    ]
    agent_weeks_df = spark.createDataFrame(
        rows, ["week_start", "agent_id", *meeting.AGENT_METRICS]
    )
    changes_df = (
        meeting.compare_agent_weeks(agent_weeks_df)
        .dropna(subset=["trend"])
        .select("metric", "delta", "trend")
    )
    expected = [
        ("conv", -1, "worse"),
        ("csat", 0, "stable"),
        ("frt_med", -0.1, "better"),
        ("score", 0.2, "better"),
    ]
    assert sorted(changes_df.collect()) == expected
