-- uses: team_conversations, current_events
WITH resolutions AS (
    SELECT
        week_start,
        agent_id,
        min(event.created_at) FILTER (part_group = 'Close' AND event.created_at >= team.created_at) AS closed_at,
        max(event.created_at) FILTER (sender = 'user') AS last_asked_at,
        date_diff('microsecond', team.created_at, closed_at) / 1e6 / 60 AS minutes
    FROM team_conversations AS team LEFT JOIN current_events AS event USING (conversation_id)
    WHERE week_start IS NOT NULL
    GROUP BY conversation_id, team.created_at, week_start, agent_id
)
SELECT
    week_start,
    agent_id,
    count(*) AS conversations,
    count(closed_at) AS resolved,
    resolved - count(*) FILTER (last_asked_at > closed_at) AS stayed_closed,
    quantile_cont(minutes, 0.5) AS median_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes
FROM resolutions
GROUP BY week_start, agent_id
