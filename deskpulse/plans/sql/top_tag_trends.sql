-- uses: dashboard_rows, top_tags, tag_weekly_counts
WITH filled AS (
    SELECT tag_name, week_start, tag_rank, total, coalesce(occurrences, 0) AS occurrences
    FROM (SELECT *, unnest((SELECT list(DISTINCT week_start) FROM dashboard_rows)) AS week_start FROM top_tags)
    LEFT JOIN tag_weekly_counts USING (tag_name, week_start)
)
SELECT
    *,
    occurrences - lag(occurrences) OVER (PARTITION BY tag_name ORDER BY week_start) AS delta,
    occurrences / nullif(max(occurrences) OVER (PARTITION BY week_start), 0) AS proportion,
    tag_rank <= 3 AND dense_rank() OVER (ORDER BY week_start DESC) <= 8 AS in_chart
FROM filled
