-- uses: dashboard_team_weeks
WITH misses AS (
    SELECT week_start, 'csat_below_target' AS rule, csat_pos AS value FROM dashboard_team_weeks WHERE csat_pos < 70
    UNION ALL SELECT week_start, 'sla_below_target', frt_pct FROM dashboard_team_weeks WHERE frt_pct < 40
    UNION ALL SELECT week_start, 'slow_median', med_frt FROM dashboard_team_weeks WHERE med_frt > 8
    UNION ALL SELECT week_start, 'many_priority', prio FROM dashboard_team_weeks WHERE prio > 18
)
SELECT week_start, coalesce(rule, 'all_clear') AS rule, value
FROM dashboard_team_weeks LEFT JOIN misses USING (week_start)
