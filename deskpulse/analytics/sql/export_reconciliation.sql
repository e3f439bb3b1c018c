-- uses: conversations_csv_ingest, current_conversations
WITH exported AS (
    SELECT
        conversation_id, created_at, priority,
        TRY_CAST(regexp_extract(try(assignee ->> '$.id'), '^\s*[+-]?\d+\s*$') AS BIGINT) AS assignee_id,
        TRY_CAST(regexp_extract(try(conversation_rating ->> '$.rating'), '^[\s\d.eE+-]+$') AS DOUBLE) AS rating
    FROM conversations_csv_ingest
    WHERE conversation_id IS NOT NULL
),
matching AS (
    SELECT * FROM exported
    INTERSECT SELECT conversation_id, created_at, priority, assignee_id, rating FROM current_conversations
),
loaded AS (SELECT id AS conversation_id, count(*) AS versions FROM raw_conversations GROUP BY id)
SELECT
    conversation_id,
    count(*) AS export_records,
    coalesce(versions, 0) AS raw_rows,
    CASE
        WHEN versions IS NULL THEN 'unknown'
        WHEN conversation_id IN (SELECT conversation_id FROM matching) THEN 'current'
        ELSE 'outdated'
    END AS status
FROM exported LEFT JOIN loaded USING (conversation_id)
GROUP BY conversation_id, versions
