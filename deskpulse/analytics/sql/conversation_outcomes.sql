-- uses: current_conversations, current_events
WITH exchanges AS (
    SELECT
        conversation_id,
        min(created_at) FILTER (sender = 'user') AS asked_at,
        min(created_at) FILTER (sender = 'admin') AS answered_at,
        max(created_at) FILTER (sender = 'bot') AS last_bot_at
    FROM current_events
    GROUP BY conversation_id
)
SELECT
    week_start,
    is_support,
    CASE
        WHEN answered_at IS NOT NULL AND (asked_at IS NULL OR asked_at >= answered_at) THEN 'agent_first'
        WHEN asked_at IS NULL THEN 'abandoned'
        WHEN answered_at IS NOT NULL THEN 'answered'
        WHEN last_bot_at > asked_at THEN 'bot_only'
        ELSE 'unanswered'
    END AS outcome,
    count(*) AS conversations,
    100 * conversations / sum(conversations) OVER (PARTITION BY week_start, is_support) AS share_pct
FROM current_conversations LEFT JOIN exchanges USING (conversation_id)
WHERE week_start IS NOT NULL
GROUP BY week_start, is_support, outcome
