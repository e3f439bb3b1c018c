-- uses: parsed_conversations, parsed_events, conversation_facts
WITH tested AS (
    SELECT
        count(*) AS checked,
        MAP {
            'conversation_null_id': count(*) - count(id),
            'conversation_repeated_id': count(id) - count(DISTINCT id),
            'conversation_null_time': count(*) - count(created_at),
            'unknown_state': count(*) - count(*) FILTER (state IN ('open', 'closed', 'snoozed')),
            'broken_rating_json': count(*) FILTER (conversation_rating <> '' AND NOT json_valid(conversation_rating)),
            'broken_tags_json': count(*) FILTER (tags <> '' AND NOT json_valid(tags)),
            'rating_out_of_range': count(*) FILTER (rating NOT BETWEEN 1 AND 5)
        } AS failures
    FROM parsed_conversations
    UNION ALL
    SELECT
        count(*),
        MAP {
            'event_null_key': count(*) FILTER (id IS NULL OR conversation_id IS NULL),
            'event_repeated_id': count(id) - count(DISTINCT id),
            'event_orphan':
                count(conversation_id) - count(*) FILTER (conversation_id IN (SELECT id FROM raw_conversations)),
            'unknown_author_type': count(*) - count(*) FILTER (author_type IN ('user', 'admin', 'bot'))
        }
    FROM parsed_events
    UNION ALL
    SELECT count(*), MAP {'negative_frt': count(*) FILTER (frt_seconds < 0)} FROM conversation_facts
)
SELECT *, failed = 0 AS passed
FROM (SELECT unnest(map_keys(failures)) AS rule, checked, unnest(map_values(failures)) AS failed FROM tested)
