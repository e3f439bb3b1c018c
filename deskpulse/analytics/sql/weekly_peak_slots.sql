-- uses: team_conversations
WITH peaks AS (
    SELECT
        week_start,
        isodow(created_at)::INTEGER AS day_of_week_iso,
        hour(created_at)::INTEGER AS hour_of_day,
        count(*) AS conversations,
        100 * conversations / sum(conversations) OVER (PARTITION BY week_start) AS share_pct
    FROM team_conversations
    WHERE week_start IS NOT NULL
    GROUP BY week_start, day_of_week_iso, hour_of_day
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY conversations DESC, min(created_at)) = 1
)
SELECT
    *,
    24 * day_of_week_iso + hour_of_day - lag(24 * day_of_week_iso + hour_of_day) OVER (ORDER BY week_start)
        AS shift_hours
FROM peaks
