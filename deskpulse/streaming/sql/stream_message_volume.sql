-- uses: parsed_events
SELECT
    date_trunc('hour', created_at) AS hour_start,
    author_type,
    count(DISTINCT id) AS messages,
    count(DISTINCT conversation_id) AS conversations
FROM parsed_events
WHERE id IS NOT NULL AND created_at IS NOT NULL AND sender IN ('user', 'admin')
GROUP BY ALL
