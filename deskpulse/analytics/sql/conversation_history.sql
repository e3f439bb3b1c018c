-- uses: parsed_conversations
WITH extractions AS (
    SELECT
        conversation_id,
        _sdc_extracted_at AS valid_from,
        struct_pack(state, priority, assignee_id, rating) AS tracked
    FROM parsed_conversations
    WHERE id IS NOT NULL AND _sdc_extracted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, _sdc_extracted_at ORDER BY _sdc_sequence DESC) = 1
),
changes AS (
    SELECT *
    FROM extractions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY conversation_id ORDER BY valid_from)
)
SELECT
    conversation_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    tracked.*,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY conversation_id ORDER BY valid_from)
