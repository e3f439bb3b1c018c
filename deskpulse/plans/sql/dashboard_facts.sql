-- uses: parsed_conversations, parsed_events
WITH firsts AS (
    SELECT
        conversation_id,
        min(created_at) FILTER (sender = 'user') AS first_user_at,
        min(created_at) FILTER (sender = 'admin') AS first_admin_at
    FROM parsed_events
    GROUP BY conversation_id
)
SELECT
    conversation_id, created_at, assignee_id, rating AS csat_rating, week_start,
    (isodow(created_at) - 1)::INTEGER AS day_of_week,
    hour(created_at)::INTEGER AS hour_of_day,
    coalesce(assignee_id IN (SELECT agent_id FROM support_agents), false) AS is_support,
    rating IS NOT NULL AS has_csat,
    coalesce(rating >= 4, false) AS is_csat_positive,
    priority IS NOT DISTINCT FROM 'priority' AS is_priority,
    tag_list, first_user_at, first_admin_at,
    nullif(greatest(date_diff('microsecond', first_user_at, first_admin_at), 0), 0) / 1e6 AS frt_seconds,
    frt_seconds / 60 AS frt_minutes,
    first_admin_at IS NOT NULL AS has_reply,
    coalesce(frt_seconds <= 300, false) AS sla_met
FROM parsed_conversations LEFT JOIN firsts USING (conversation_id)
