-- uses: dashboard_team_weeks
SELECT
    week_start, conv, prio, rated, csat_pos, frt_pct, avg_score,
    conv - lag(conv) OVER (ORDER BY week_start) AS volume_delta,
    100 * volume_delta / (conv - volume_delta) AS volume_change_pct,
    100 * rated / conv AS rating_pct,
    100 * rated < 15 * conv AS low_rating_rate,
    CASE WHEN csat_pos >= 75 THEN 'green' WHEN csat_pos >= 65 THEN 'amber' ELSE 'red' END AS csat_band,
    CASE WHEN frt_pct >= 45 THEN 'green' WHEN frt_pct >= 35 THEN 'amber' ELSE 'red' END AS sla_band,
    CASE WHEN avg_score >= 4.2 THEN 'green' WHEN avg_score >= 3.9 THEN 'amber' ELSE 'red' END AS score_band,
    week_start = max(week_start) OVER () AS is_latest
FROM dashboard_team_weeks
