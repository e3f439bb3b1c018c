-- uses: parsed_events
SELECT *
FROM parsed_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC) = 1
    AND conversation_id IS NOT NULL
    AND created_at IS NOT NULL
