-- uses: team_facts, layered_rows, dashboard_rows
WITH flags AS (
    SELECT 'default' AS model, week_start, [true, csat_rating IS NOT NULL, has_reply, timed_seconds <= 300] AS holds
    FROM team_facts
    UNION ALL
    SELECT 'layered', week_start, [true, csat_rating IS NOT NULL, replies > 0, seconds <= 300]
    FROM layered_rows WHERE agent_id IS NOT NULL
    UNION ALL
    SELECT 'dashboard', week_start, [true, has_csat, has_reply, sla_met] FROM dashboard_rows
)
SELECT
    week_start,
    metric,
    count(*) FILTER (counts AND model = 'default') AS default_value,
    count(*) FILTER (counts AND model = 'layered') AS layered_value,
    count(*) FILTER (counts AND model = 'dashboard') AS dashboard_value,
    greatest(default_value, layered_value, dashboard_value) - least(default_value, layered_value, dashboard_value)
        AS spread
FROM (
    SELECT *, unnest(['conversations', 'rated', 'replied', 'within_sla']) AS metric, unnest(holds) AS counts
    FROM flags
)
WHERE week_start IS NOT NULL
GROUP BY week_start, metric
