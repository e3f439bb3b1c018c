-- uses: parsed_conversations
SELECT
    conversation_id, created_at, updated_at, waiting_since, state, open AS is_open, priority, read AS is_read,
    whole_rating AS csat_rating,
    remark AS csat_remark,
    coalesce(assignee_id, bare_assignee_id) AS assignee_id,
    week_start,
    isodow(created_at)::INTEGER AS day_of_week_iso,
    hour(created_at)::INTEGER AS hour_of_day
FROM parsed_conversations
WHERE id IS NOT NULL
