SELECT
    id AS conversation_id, created_at, updated_at, state, priority, assignee, conversation_rating, tags,
    _sdc_sequence AS version_sequence,
    min(_sdc_batched_at) OVER (PARTITION BY id) AS first_batched_at,
    max(_sdc_batched_at) OVER (PARTITION BY id) AS last_batched_at
FROM raw_conversations
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC) = 1
