-- uses: dashboard_rows
WITH counts AS (
    SELECT week_start, stars, count(*) FILTER (csat_rating = stars) AS ratings
    FROM (SELECT week_start, csat_rating, unnest([1, 2, 3, 4, 5]) AS stars FROM dashboard_rows)
    GROUP BY week_start, stars
)
SELECT
    *,
    100 * ratings / nullif(sum(ratings) OVER same_week, 0) AS share_pct,
    100 * sum(ratings) FILTER (stars >= 4) OVER same_week / nullif(sum(ratings) OVER same_week, 0) AS positive_pct
FROM counts
WINDOW same_week AS (PARTITION BY week_start)
