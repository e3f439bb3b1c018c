-- uses: team_scorecard
SELECT week_start, 'volume_up' AS rule, 'alert' AS level, volume_change_pct AS value
FROM team_scorecard WHERE 10 * volume_delta > conv - volume_delta
UNION ALL SELECT week_start, 'csat_high', 'praise', csat_pos FROM team_scorecard WHERE csat_pos >= 78
UNION ALL SELECT week_start, 'csat_low', 'alert', csat_pos FROM team_scorecard WHERE csat_pos < 68
UNION ALL SELECT week_start, 'sla_low', 'alert', frt_pct FROM team_scorecard WHERE frt_pct < 38
