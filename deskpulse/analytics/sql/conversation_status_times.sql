-- uses: team_conversations, current_events
-- Each customer message starts an exchange, within which nothing counts after the first closure.
WITH steps AS (
    SELECT conversation_id, agent_id, created_at AS since, '' AS event_id, 'new' AS status
    FROM team_conversations WHERE created_at IS NOT NULL
    UNION ALL
    SELECT c.conversation_id, agent_id, e.created_at, '#' || e.id, CASE
        WHEN part_group = 'Close' THEN 'closed' WHEN part_group = 'Snooze' THEN 'snoozed'
        WHEN sender = 'user' THEN 'agent_turn' WHEN sender = 'admin' THEN 'customer_turn'
    END
    FROM team_conversations AS c
    JOIN current_events AS e ON e.conversation_id = c.conversation_id AND e.created_at >= c.created_at
),
exchanges AS (
    SELECT *, count(*) FILTER (status = 'agent_turn') OVER (PARTITION BY conversation_id ORDER BY since, event_id) AS turn
    FROM steps WHERE status IS NOT NULL
),
effective AS (
    SELECT * FROM exchanges
    QUALIFY count(*) FILTER (status = 'closed') OVER (PARTITION BY conversation_id, turn ORDER BY since, event_id)
        = (status = 'closed')::INTEGER
),
periods AS (
    SELECT
        *,
        status <> lag(status) OVER life AS is_change,
        lead(since) OVER life AS next_at,
        if(status = 'closed', since, greatest(since, (SELECT max(created_at) FROM current_events))) AS open_end
    FROM effective
    WINDOW life AS (PARTITION BY conversation_id ORDER BY since, event_id)
)
SELECT
    conversation_id,
    agent_id,
    max(status) FILTER (next_at IS NULL) AS final_status,
    sum(if(status = 'new', micros, 0)) / 1e6 AS new_seconds,
    sum(if(status = 'agent_turn', micros, 0)) / 1e6 AS agent_turn_seconds,
    sum(if(status = 'customer_turn', micros, 0)) / 1e6 AS customer_turn_seconds,
    sum(if(status = 'snoozed', micros, 0)) / 1e6 AS snoozed_seconds,
    sum(if(status = 'closed', micros, 0)) / 1e6 AS closed_seconds,
    count(*) FILTER (is_change) AS status_changes
FROM (SELECT *, date_diff('microsecond', since, coalesce(next_at, open_end)) AS micros FROM periods)
GROUP BY conversation_id, agent_id
