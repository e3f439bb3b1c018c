-- uses: team_facts, summer_time
WITH asked AS (
    SELECT has_reply, timed_seconds, first_user_at + to_hours(if(starts_at IS NULL, 1, 2)) AS wall_time
    FROM team_facts LEFT JOIN summer_time ON first_user_at >= starts_at AND first_user_at < ends_at
    WHERE first_user_at IS NOT NULL
)
SELECT
    isodow(wall_time)::INTEGER AS day_of_week_iso,
    hour(wall_time)::INTEGER AS hour_of_day,
    count(*) AS conversations,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (timed_seconds <= 300) AS within_sla,
    count(*) FILTER (timed_seconds > 300) AS late,
    count(*) FILTER (NOT has_reply) AS unanswered,
    100 * within_sla / nullif(replied, 0) AS sla_pct,
    median(timed_seconds) AS median_frt_seconds,
    100 * (late + unanswered) / nullif(sum(late + unanswered) OVER (), 0) AS share_of_misses_pct
FROM asked
GROUP BY day_of_week_iso, hour_of_day
