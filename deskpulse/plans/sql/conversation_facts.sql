-- uses: latest_conversations, first_messages
SELECT
    conversation_id, created_at, assignee_id, whole_rating AS csat_rating, priority, state,
    first_user_at, first_admin_at,
    date_diff('second', first_user_at, first_admin_at) AS frt_seconds,
    round(frt_seconds / 6)::BIGINT / 10 AS frt_minutes,
    first_admin_at IS NOT NULL AS has_reply,
    coalesce(frt_seconds <= 300, false) AS sla_met,
    whole_rating >= 4 AS csat_positive,
    is_support,
    week_start,
    dayofweek(created_at)::INTEGER AS day_of_week,
    hour(created_at)::INTEGER AS hour_of_day
FROM latest_conversations LEFT JOIN first_messages USING (conversation_id)
