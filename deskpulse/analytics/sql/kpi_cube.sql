-- uses: team_facts
SELECT
    week_start, agent_id, is_priority,
    count(*) AS conversations,
    count(csat_rating) AS rated,
    count(*) FILTER (csat_positive) AS positive,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (timed_seconds <= 300) AS within_sla,
    avg(csat_rating) AS avg_rating,
    median(timed_seconds) AS median_frt_seconds
FROM team_facts
WHERE week_start IS NOT NULL
GROUP BY CUBE (week_start, agent_id, is_priority)
HAVING count(*) > 0
