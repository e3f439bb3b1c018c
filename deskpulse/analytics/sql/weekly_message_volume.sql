-- uses: team_conversations, current_events
WITH written AS (
    SELECT
        *,
        date_trunc('week', created_at)::DATE AS week_start,
        count(*) OVER (PARTITION BY week_start, sender, conversation_id) AS in_conversation,
        CASE WHEN json_valid(attachments) THEN json_array_length(attachments) END AS files
    FROM current_events
    WHERE sender IN ('user', 'admin') AND conversation_id IN (SELECT conversation_id FROM team_conversations)
)
SELECT
    week_start,
    author_type,
    count(*) AS messages,
    count(DISTINCT conversation_id) AS conversations,
    count(DISTINCT author_id) AS authors,
    count(*) FILTER (files > 0) AS with_attachments,
    max(in_conversation) AS busiest_conversation_messages
FROM written
GROUP BY ALL
