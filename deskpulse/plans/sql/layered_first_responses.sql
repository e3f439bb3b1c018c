-- uses: layered_rows
SELECT
    conversation_id,
    first_response_at,
    created_at AS conversation_created_at,
    seconds AS first_response_seconds,
    tenths / 10 AS first_response_minutes,
    seconds <= 300 AS sla_met
FROM layered_rows
WHERE replies > 0
