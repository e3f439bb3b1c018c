-- uses: team_conversations, current_events
WITH since_asked AS (
    SELECT
        conversation_id,
        sender,
        date_diff(
            'second', min(created_at) FILTER (sender = 'user') OVER (PARTITION BY conversation_id), created_at
        ) AS wait
    FROM current_events
),
waits AS (
    SELECT
        conversation_id,
        min(wait) FILTER (wait > 0 AND sender = 'admin') AS human_wait,
        min(wait) FILTER (wait > 0 AND sender IN ('admin', 'bot')) AS any_wait
    FROM since_asked
    WHERE wait IS NOT NULL
    GROUP BY conversation_id
)
SELECT
    week_start,
    count(*) AS asked,
    count(human_wait) AS human_answered,
    count(any_wait) AS any_answered,
    count(*) FILTER (human_wait <= 300) AS human_within,
    count(*) FILTER (any_wait <= 300) AS any_within,
    100 * human_within / nullif(human_answered, 0) AS human_sla_pct,
    100 * any_within / nullif(any_answered, 0) AS any_sla_pct
FROM team_conversations JOIN waits USING (conversation_id)
WHERE week_start IS NOT NULL
GROUP BY week_start
