-- uses: export_records
SELECT
    record_id, status, conversation_id, created_at,
    accepted[10] AS priority,
    accepted[11] AS assignee,
    accepted[12] AS conversation_rating,
    accepted[13] AS tags
FROM export_records
WHERE export = 'conversations'
