-- uses: parsed_events
WITH placed AS (
    SELECT conversation_id, sender, date_trunc('second', created_at) AS sent_at
    FROM parsed_events
    WHERE conversation_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    conversation_id,
    min(sent_at) FILTER (sender = 'user') AS asked_at,
    min(sent_at) FILTER (sender = 'admin') AS answered_at,
    date_diff('second', asked_at, coalesce(answered_at, max(max(sent_at)) OVER ())) AS waited_seconds,
    if(answered_at IS NULL, 'waiting', 'answered_late') AS status
FROM placed
GROUP BY conversation_id
QUALIFY waited_seconds > 300
