-- uses: dashboard_agent_weeks
SELECT
    week_start, agent_id, agent_name, csat, frt_pct, frt_med,
    CASE WHEN csat >= 75 THEN 'green' WHEN csat >= 65 THEN 'amber' WHEN csat < 65 THEN 'red' END AS csat_band,
    CASE WHEN frt_pct >= 45 THEN 'green' WHEN frt_pct >= 35 THEN 'amber' WHEN frt_pct < 35 THEN 'red' END
        AS sla_band,
    CASE WHEN frt_med <= 5 THEN 'green' WHEN frt_med <= 8 THEN 'amber' WHEN frt_med > 8 THEN 'red' END
        AS frt_band,
    conv = 0 AS is_idle
FROM dashboard_agent_weeks
