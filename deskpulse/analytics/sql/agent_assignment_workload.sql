-- uses: agent_spells
WITH pieces AS (
    SELECT *, date_diff('microsecond', greatest(started_at, monday), least(ended_at, monday + INTERVAL 7 DAY)) AS held
    FROM (
        SELECT *, unnest(generate_series(date_trunc('week', started_at), ended_at, INTERVAL 7 DAY)) AS monday
        FROM agent_spells
    )
)
SELECT
    monday::DATE AS week_start,
    agent_id,
    count(*) FILTER (started_at >= monday) AS assignments,
    count(DISTINCT conversation_id) AS conversations,
    sum(held) / 1e6 / 3600 AS held_hours
FROM pieces
WHERE started_at >= monday OR held > 0
GROUP BY ALL
