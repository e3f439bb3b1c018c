-- uses: dashboard_rows
SELECT
    day_of_week,
    ['Lun', 'Mar', 'Mer', 'Jeu', 'Ven', 'Sam', 'Dim'][day_of_week + 1] AS day_label,
    day_of_week >= 5 AS is_weekend,
    count(*) FILTER (hour_of_day BETWEEN 7 AND 18) AS conversations,
    count(hour_of_day) - conversations AS other_hours,
    conversations > 0 AND conversations = max(conversations) OVER () AS is_busiest
FROM (SELECT range::INTEGER AS day_of_week FROM range(7)) LEFT JOIN dashboard_rows USING (day_of_week)
GROUP BY day_of_week
