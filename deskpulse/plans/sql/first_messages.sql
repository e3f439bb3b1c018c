-- uses: staged_messages
SELECT
    conversation_id,
    min(created_at) FILTER (author_type = 'user') AS first_user_at,
    min(created_at) FILTER (author_type = 'admin') AS first_admin_at
FROM staged_messages
WHERE conversation_id IS NOT NULL
GROUP BY conversation_id
