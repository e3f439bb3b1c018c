-- uses: current_events
WITH changes AS (
    SELECT *
    FROM current_events
    WHERE part_group = 'Assignment' AND target_id IS NOT NULL
    QUALIFY target_id IS DISTINCT FROM lag(target_id) OVER (PARTITION BY conversation_id ORDER BY created_at, event_id)
),
passes AS (
    SELECT
        conversation_id,
        target_id AS from_id,
        lead(target_id) OVER in_order AS to_id,
        lead(target_id, 2) OVER in_order AS then_id,
        date_diff('microsecond', created_at, lead(created_at) OVER in_order) / 1e6 AS seconds
    FROM changes
    WINDOW in_order AS (PARTITION BY conversation_id ORDER BY created_at, event_id)
)
SELECT
    from_id,
    to_id,
    count(*) AS handoffs,
    count(DISTINCT conversation_id) AS conversations,
    count(*) FILTER (then_id = from_id) AS returned,
    median(seconds) AS median_seconds,
    from_id IN (SELECT agent_id FROM support_agents) AS from_team,
    to_id IN (SELECT agent_id FROM support_agents) AS to_team
FROM passes
WHERE to_id IS NOT NULL
GROUP BY from_id, to_id
