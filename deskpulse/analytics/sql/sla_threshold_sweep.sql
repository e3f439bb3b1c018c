-- uses: team_facts
SELECT
    week_start,
    threshold_seconds,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (timed_seconds <= threshold_seconds) AS within_threshold,
    100 * within_threshold / nullif(replied, 0) AS sla_pct,
    coalesce(sla_pct >= 40, false) AS meets_goal
FROM (SELECT *, unnest([60, 120, 300, 600, 900, 1800, 3600, 14400, 86400]) AS threshold_seconds FROM team_facts)
WHERE week_start IS NOT NULL
GROUP BY week_start, threshold_seconds
