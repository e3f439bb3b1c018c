-- uses: current_conversations, current_events
WITH holders AS (
    SELECT
        assignee_id::VARCHAR AS party_id,
        count(*) AS held,
        bool_or(CASE WHEN json_valid(assignee) THEN (assignee ->> '$.type') = 'admin' END) AS is_human
    FROM current_conversations
    GROUP BY assignee_id
),
writers AS (
    SELECT author_id AS party_id, count(*) AS written, max(created_at) AS last_message_at
    FROM current_events
    WHERE sender = 'admin'
    GROUP BY author_id
)
SELECT
    party_id,
    agent_name,
    coalesce(held, 0) AS conversations,
    coalesce(written, 0) AS messages,
    last_message_at,
    CASE
        WHEN agent_name IS NOT NULL THEN if(written IS NULL, 'silent_member', 'active_member')
        ELSE if(written IS NOT NULL OR is_human, 'unlisted_agent', 'inbox_or_bot')
    END AS status
FROM (SELECT agent_id::VARCHAR AS party_id, agent_name FROM support_agents)
FULL JOIN holders USING (party_id)
FULL JOIN writers USING (party_id)
WHERE party_id IS NOT NULL
