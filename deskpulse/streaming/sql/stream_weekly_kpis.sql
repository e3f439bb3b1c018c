-- uses: team_facts
SELECT
    week_start,
    agent_id,
    count(*) AS conversations,
    count(csat_rating) AS rated,
    count(*) FILTER (csat_positive) AS positive,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (timed_seconds <= 300) AS within_sla
FROM team_facts
WHERE week_start IS NOT NULL
GROUP BY ALL
