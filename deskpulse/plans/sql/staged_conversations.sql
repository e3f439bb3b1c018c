-- uses: latest_conversations
SELECT conversation_id, created_at, assignee_id, whole_rating AS csat_rating, tags AS tags_raw, priority, state
FROM latest_conversations
