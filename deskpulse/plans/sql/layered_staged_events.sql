-- uses: parsed_events
SELECT
    event_id, conversation_id, part_group, created_at, assigned_to, author_id,
    coalesce(lower(author_type), 'unknown') AS author_type
FROM parsed_events
WHERE event_id IS NOT NULL AND conversation_id IS NOT NULL
