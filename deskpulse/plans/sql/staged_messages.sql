-- uses: parsed_events
SELECT event_id, conversation_id, created_at, author_type
FROM parsed_events
WHERE sender <> 'bot'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC) = 1
