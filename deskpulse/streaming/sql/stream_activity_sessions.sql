-- uses: parsed_events
WITH acts AS (
    SELECT agent_id, created_at, id, conversation_id
    FROM parsed_events JOIN support_agents ON author_id = agent_id::VARCHAR
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND author_type = 'admin'
),
paused AS (
    SELECT *, created_at >= lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS after_break
    FROM acts
    WINDOW in_order AS (PARTITION BY agent_id ORDER BY created_at)
)
SELECT
    agent_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(DISTINCT id) AS actions,
    count(DISTINCT conversation_id) AS conversations
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY agent_id ORDER BY created_at) AS breaks FROM paused)
GROUP BY agent_id, breaks
