-- uses: agent_spells
-- A peak can only begin when a spell starts or at midnight, so the spells are counted at each such instant.
WITH instants AS (
    SELECT agent_id, started_at AS instant FROM agent_spells
    UNION
    SELECT agent_id, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY))
    FROM agent_spells
)
SELECT instants.agent_id, instant::DATE AS work_date, count(*) AS peak, instant AS peak_at
FROM instants
JOIN agent_spells ON instants.agent_id = agent_spells.agent_id AND started_at <= instant AND instant < ended_at
GROUP BY instants.agent_id, instant
QUALIFY row_number() OVER (PARTITION BY instants.agent_id, work_date ORDER BY peak DESC, instant) = 1
