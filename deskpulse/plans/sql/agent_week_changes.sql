-- uses: dashboard_agent_weeks
WITH figures AS (
    SELECT
        week_start, agent_id, conv,
        unnest(['conv', 'csat', 'score', 'frt_pct', 'frt_med']) AS metric,
        unnest([conv, csat, score, frt_pct, frt_med]) AS value
    FROM dashboard_agent_weeks
)
SELECT
    week_start, agent_id, metric, value,
    lag(value) OVER (PARTITION BY agent_id, metric ORDER BY week_start) AS previous,
    CASE WHEN conv > 0 THEN (round(10 * value) - round(10 * previous)) / 10 END AS delta,
    CASE
        WHEN delta = 0 THEN 'stable'
        WHEN (delta < 0) = (metric = 'frt_med') THEN 'better'
        WHEN delta IS NOT NULL THEN 'worse'
    END AS trend
FROM figures
