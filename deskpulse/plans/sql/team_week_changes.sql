-- uses: dashboard_team_weeks
WITH figures AS (
    SELECT
        week_start,
        unnest(['csat_pos', 'avg_score', 'frt_pct', 'med_frt', 'rating_pct']) AS metric,
        unnest([csat_pos, avg_score, frt_pct, med_frt, round_even(1000 * rated / conv, 0) / 10]) AS value
    FROM dashboard_team_weeks
),
paired AS (
    SELECT *, lag(week_start) OVER weeks AS previous_week, lag(value) OVER weeks AS previous
    FROM figures
    WINDOW weeks AS (PARTITION BY metric ORDER BY week_start)
)
SELECT
    *,
    round(value - previous, 1) AS delta,
    CASE
        WHEN delta = 0 THEN 'stable'
        WHEN delta NOTNULL THEN if((delta < 0) = (metric = 'med_frt'), 'better', 'worse')
    END AS trend
FROM paired
