-- uses: dashboard_team_weeks
SELECT
    selected.week_start AS selected_week,
    shown.week_start,
    selected.position - shown.position AS weeks_back,
    shown.conv, shown.csat_pos, shown.med_frt,
    shown.csat_pos >= 70 AS csat_on_target,
    shown.med_frt <= 5 AS frt_on_target,
    coalesce(shown.conv > earlier.conv AND shown.csat_pos < earlier.csat_pos, false) AS under_strain
FROM dashboard_team_weeks AS selected
JOIN dashboard_team_weeks AS shown ON selected.position - shown.position BETWEEN 0 AND 7
LEFT JOIN dashboard_team_weeks AS earlier ON earlier.position = shown.position - 1
