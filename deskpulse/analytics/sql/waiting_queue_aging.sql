-- uses: current_conversations
WITH waiting AS (
    SELECT *, (SELECT max(_sdc_batched_at) FROM raw_conversations) AS report_time
    FROM current_conversations
    WHERE state IN ('open', 'snoozed') AND waiting_since IS NOT NULL
)
SELECT
    conversation_id, assignee_id, is_support,
    priority IS NOT DISTINCT FROM 'priority' AS is_priority,
    date_diff('second', waiting_since, report_time) AS waiting_seconds,
    coalesce(state = 'snoozed' AND snoozed_until <= report_time, false) AS snooze_expired,
    row_number() OVER (PARTITION BY assignee_id ORDER BY is_priority DESC, waiting_since, id) AS queue_position
FROM waiting
