-- uses: layered_rows
SELECT
    conversation_id, created_at, updated_at, state, is_open, priority, week_start, day_of_week_iso, hour_of_day,
    csat_rating, csat_remark,
    csat_rating IS NOT NULL AS has_csat,
    assignee_id, agent_name,
    agent_id IS NOT NULL AS is_support_team_conversation,
    first_response_at,
    seconds AS first_response_seconds,
    tenths / 10 AS first_response_minutes,
    seconds <= 300 AS sla_met,
    replies IS NOT NULL AS has_admin_reply
FROM layered_rows
