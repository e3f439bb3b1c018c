-- uses: layered_staged_conversations, layered_staged_events
-- Every staged conversation row with its agent and the time to the first human reply.
WITH replies AS (
    SELECT conversation_id, min(created_at) AS first_response_at, count(*) AS replies
    FROM layered_staged_events
    WHERE part_group = 'Message' AND author_type = 'admin'
    GROUP BY conversation_id
)
SELECT
    *,
    date_diff('second', created_at, first_response_at) AS seconds,
    round(seconds / 6)::BIGINT AS tenths
FROM layered_staged_conversations
LEFT JOIN replies USING (conversation_id)
LEFT JOIN support_agents ON assignee_id = agent_id
