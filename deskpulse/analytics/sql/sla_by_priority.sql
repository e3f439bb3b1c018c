-- uses: team_facts
SELECT
    week_start,
    if(is_priority, 'priority', 'standard') AS tier,
    if(is_priority, 120, 300) AS target_seconds,
    count(*) AS conversations,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (timed_seconds <= if(is_priority, 120, 300)) AS within_target,
    100 * within_target / nullif(replied, 0) AS sla_pct,
    median(timed_seconds) AS median_frt_seconds
FROM team_facts
WHERE week_start IS NOT NULL
GROUP BY week_start, is_priority
