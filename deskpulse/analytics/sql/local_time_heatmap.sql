-- uses: team_conversations, summer_time
WITH clocks AS (
    SELECT created_at + to_hours(if(starts_at IS NULL, 1, 2)) AS wall_time
    FROM team_conversations LEFT JOIN summer_time ON created_at >= starts_at AND created_at < ends_at
    WHERE created_at IS NOT NULL
)
SELECT
    date_trunc('week', wall_time)::DATE AS local_week_start,
    isodow(wall_time)::INTEGER AS day_of_week_iso,
    hour(wall_time)::INTEGER AS hour_of_day,
    count(*) AS conversations
FROM clocks
GROUP BY ALL
