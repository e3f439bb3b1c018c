-- uses: dashboard_rows
WITH slots AS (
    SELECT day_of_week, hour_of_day, count(created_at) AS conversations
    FROM (SELECT range::INTEGER AS day_of_week, unnest(range(7, 19))::INTEGER AS hour_of_day FROM range(7))
    LEFT JOIN dashboard_rows USING (day_of_week, hour_of_day)
    GROUP BY ALL
)
SELECT
    day_of_week,
    hour_of_day,
    ['Lun', 'Mar', 'Mer', 'Jeu', 'Ven', 'Sam', 'Dim'][day_of_week + 1] AS day_label,
    conversations,
    conversations / nullif(max(conversations) OVER (), 0) AS intensity,
    coalesce(intensity = 1, false) AS is_peak
FROM slots
