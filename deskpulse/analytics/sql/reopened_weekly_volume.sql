-- uses: team_conversations, current_events
WITH returns AS (
    SELECT conversation_id, date_trunc('week', created_at)::DATE AS week_start
    FROM current_events
    WHERE part_group = 'Close' OR sender = 'user'
    QUALIFY sender = 'user'
        AND lag(part_group) OVER (PARTITION BY conversation_id ORDER BY created_at, event_id) = 'Close'
),
creations AS (SELECT conversation_id, week_start FROM team_conversations WHERE week_start IS NOT NULL),
entries AS (
    SELECT *, true AS is_creation FROM creations
    UNION ALL SELECT *, false FROM returns SEMI JOIN creations USING (conversation_id)
)
SELECT
    week_start,
    count(*) FILTER (is_creation) AS created,
    count(*) FILTER (NOT is_creation) AS reopenings,
    count(DISTINCT conversation_id) FILTER (NOT is_creation) AS reopened,
    count(DISTINCT conversation_id) - created AS carried_in,
    count(DISTINCT conversation_id) AS workload
FROM entries
GROUP BY week_start
