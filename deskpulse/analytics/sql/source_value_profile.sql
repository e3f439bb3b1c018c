-- uses: parsed_events
WITH cells AS (
    SELECT 'state' AS field, state AS value, _sdc_batched_at, state IN ('open', 'closed', 'snoozed') AS is_listed
    FROM raw_conversations
    UNION ALL
    SELECT 'priority', priority, _sdc_batched_at, priority IN ('priority', 'not_priority') FROM raw_conversations
    UNION ALL
    SELECT
        'part_group', part_group, _sdc_batched_at,
        part_group IN ('Message', 'Quick Reply', 'Assignment', 'Close', 'Snooze', '')
    FROM raw_parts
    UNION ALL
    SELECT 'author_type', author_type, _sdc_batched_at, author_type IN ('user', 'admin', 'bot') FROM parsed_events
)
SELECT
    field,
    value,
    count(*) AS row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY field) AS share_pct,
    min(_sdc_batched_at) AS first_batched_at,
    max(_sdc_batched_at) AS last_batched_at,
    coalesce(bool_and(is_listed), false) AS documented
FROM cells
GROUP BY field, value
