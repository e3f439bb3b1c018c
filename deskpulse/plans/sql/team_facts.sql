-- uses: conversation_facts
-- The team's facts, with the response times that count in seconds and in tenths of a minute.
SELECT
    *,
    assignee_id AS agent_id,
    priority IS NOT DISTINCT FROM 'priority' AS is_priority,
    CASE WHEN frt_seconds > 0 THEN frt_seconds END AS timed_seconds,
    round(timed_seconds / 6) AS timed_tenths
FROM conversation_facts
WHERE is_support
