-- uses: local_time_heatmap
WITH slots AS (
    SELECT
        days.range::INTEGER AS day_of_week,
        hours.range::INTEGER AS hour_of_day,
        coalesce(sum(seen.conversations) FILTER (seen.hour_of_day = hours.range), 0)::BIGINT AS volume,
        coalesce(sum(seen.conversations) FILTER (seen.hour_of_day BETWEEN 7 AND 18), 0)::BIGINT AS inside,
        coalesce(sum(seen.conversations), 0)::BIGINT AS whole_day
    FROM range(7) AS days
    CROSS JOIN range(7, 19) AS hours
    LEFT JOIN local_time_heatmap AS seen ON day_of_week_iso = days.range + 1
    GROUP BY days.range, hours.range
)
SELECT
    day_of_week,
    hour_of_day,
    volume AS conversations,
    volume / nullif(max(volume) OVER (), 0) AS intensity,
    volume > 0 AND volume = max(volume) OVER () AS is_peak,
    inside AS day_conversations,
    whole_day - inside AS day_other_hours,
    inside > 0 AND inside = max(inside) OVER () AS is_busiest_day
FROM slots
