-- uses: export_records
SELECT
    record_id, status, conversation_id, created_at,
    accepted[4] AS part_group,
    CASE
        WHEN json_valid(accepted[5]) THEN coalesce(accepted[5] ->> '$.type', '')
        WHEN status = 'ok' THEN ''
    END AS author_type
FROM export_records
WHERE export = 'events'
