"""The team's KPI targets, alert thresholds and colour bands."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Band:
    """Inclusive thresholds for a red/amber/green status. Lower is better when `green` is less than `amber`."""

    green: float
    amber: float


@dataclass(frozen=True)
class Targets:
    """Business configuration for all reports."""

    # Metric definitions.
    sla_seconds: int = 300
    priority_sla_seconds: int = 120
    positive_rating: int = 4
    time_zone: str = "Europe/Paris"
    first_office_hour: int = 7
    last_office_hour: int = 18

    # Goals and the thresholds that flag an item for the weekly meeting.
    csat_goal_pct: float = 70
    sla_goal_pct: float = 40
    median_goal_minutes: float = 5
    slow_median_minutes: float = 8
    many_priority: int = 18
    low_rating_rate_pct: float = 15

    # Thresholds for the headline insights.
    volume_rise_pct: float = 10
    csat_high_pct: float = 78
    csat_low_pct: float = 68
    sla_low_pct: float = 38

    # Colour bands.
    csat_band: Band = Band(green=75, amber=65)
    sla_band: Band = Band(green=45, amber=35)
    score_band: Band = Band(green=4.2, amber=3.9)
    median_band: Band = Band(green=5, amber=8)

    @classmethod
    def from_toml(cls, path: str | Path) -> Targets:
        """Load settings from a TOML file, using defaults for missing keys."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        bands = {
            name: Band(**thresholds)
            for name, thresholds in settings.items()
            if isinstance(thresholds, dict)
        }
        return cls(**settings | bands)


DEFAULTS = Targets()
