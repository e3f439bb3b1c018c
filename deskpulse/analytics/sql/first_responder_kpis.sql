-- uses: current_conversations, current_events
WITH replies AS (
    SELECT
        conversation_id,
        first(author_id ORDER BY created_at, event_id) FILTER (sender = 'admin') AS replier,
        date_diff(
            'second', min(created_at) FILTER (sender = 'user'), min(created_at) FILTER (sender = 'admin')
        ) AS seconds
    FROM current_events
    GROUP BY conversation_id
)
SELECT
    week_start,
    agent_id,
    count(*) AS first_replies,
    count(*) FILTER (assignee_id IS DISTINCT FROM agent_id) AS passed_on,
    count(*) FILTER (seconds BETWEEN 1 AND 300) AS within_sla,
    100 * within_sla / first_replies AS sla_pct,
    median(seconds) FILTER (seconds > 0) AS median_frt_seconds
FROM current_conversations
JOIN replies USING (conversation_id)
JOIN support_agents ON replier = agent_id::VARCHAR
WHERE week_start IS NOT NULL
GROUP BY week_start, agent_id
