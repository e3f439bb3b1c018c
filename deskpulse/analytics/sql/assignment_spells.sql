-- uses: current_events
SELECT
    event_id,
    conversation_id,
    target_id AS holder_id,
    created_at AS started_at,
    lead(created_at) OVER in_order AS ended_at,
    CASE lead(part_group) OVER in_order WHEN 'Assignment' THEN 'reassigned' WHEN 'Close' THEN 'closed' ELSE 'open' END
        AS end_reason,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS held_seconds
FROM current_events
WHERE part_group IN ('Assignment', 'Close')
WINDOW in_order AS (PARTITION BY conversation_id ORDER BY created_at, event_id)
QUALIFY part_group = 'Assignment' AND target_id IS NOT NULL
