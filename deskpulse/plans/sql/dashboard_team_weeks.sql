-- uses: dashboard_rows
WITH weeks AS (
    SELECT
        week_start,
        week_start + 6 AS sunday,
        ['jan', 'fév', 'mar', 'avr', 'mai', 'jun', 'jul', 'aoû', 'sep', 'oct', 'nov', 'déc'] AS month_names,
        count(*) AS conv,
        count(csat_rating) AS rated,
        count(*) FILTER (is_priority) AS prio,
        100 * count(*) FILTER (is_csat_positive) / nullif(rated, 0) AS positive_pct,
        10 * sum(csat_rating) / rated AS score_tenths,
        100 * count(*) FILTER (sla_met) / nullif(count(first_admin_at), 0) AS sla_pct,
        median(frt_micros) / 6e6 AS median_tenths
    FROM dashboard_rows
    GROUP BY week_start
)
SELECT
    week_start,
    row_number() OVER (ORDER BY week_start)::INTEGER AS position,
    concat_ws(
        ' ', day(week_start), CASE WHEN month(week_start) <> month(sunday) THEN month_names[month(week_start)] END,
        '–', day(sunday), month_names[month(sunday)], year(sunday)
    ) AS week_label,
    conv, rated, prio,
    coalesce(round_even(positive_pct, 0), 0)::INTEGER AS csat_pos,
    coalesce(round_even(score_tenths, 0), 0) / 10 AS avg_score,
    coalesce(round_even(sla_pct, 0), 0)::INTEGER AS frt_pct,
    coalesce(round_even(median_tenths, 0), 0) / 10 AS med_frt
FROM weeks
