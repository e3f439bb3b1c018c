WITH event_loads AS (
    SELECT conversation_id, min(_sdc_batched_at) AS first_event_batch, count(DISTINCT id) AS event_count
    FROM raw_parts
    WHERE id IS NOT NULL AND conversation_id IS NOT NULL
    GROUP BY conversation_id
),
conversation_loads AS (
    SELECT id AS conversation_id, min(_sdc_batched_at) AS first_conversation_batch FROM raw_conversations GROUP BY id
)
SELECT
    conversation_id,
    if(first_conversation_batch IS NULL, 'missing', 'late') AS status,
    first_event_batch, first_conversation_batch, event_count
FROM event_loads LEFT JOIN conversation_loads USING (conversation_id)
WHERE first_conversation_batch IS NULL OR first_conversation_batch > first_event_batch + INTERVAL 24 HOUR
