-- uses: current_conversations, current_events
-- Every current conversation with its customer, if it has one.
SELECT conversation_id, created_at, week_start, is_support, tag_names, customer_id
FROM current_conversations
LEFT JOIN (
    SELECT conversation_id, first(author_id ORDER BY created_at, event_id) AS customer_id
    FROM current_events
    WHERE sender = 'user' AND author_id IS NOT NULL
    GROUP BY conversation_id
) USING (conversation_id)
