-- uses: dashboard_rows
WITH active AS (
    SELECT
        week_start,
        assignee_id AS agent_id,
        count(*) AS conv,
        round_even(100 * count(*) FILTER (is_csat_positive) / nullif(count(csat_rating), 0), 0)::INTEGER AS csat,
        coalesce(round_even(10 * sum(csat_rating) / count(csat_rating), 0), 0) / 10 AS score,
        round_even(100 * count(*) FILTER (sla_met) / nullif(count(first_admin_at), 0), 0)::INTEGER AS frt_pct,
        coalesce(round_even(median(frt_micros) / 6e6, 0), 0) / 10 AS frt_med
    FROM dashboard_rows
    GROUP BY week_start, assignee_id
),
grid AS (SELECT unnest((SELECT list(DISTINCT week_start) FROM active)) AS week_start, * FROM support_agents)
SELECT week_start, agent_id, agent_name, coalesce(conv, 0) AS conv, csat, score, frt_pct, frt_med
FROM grid LEFT JOIN active USING (week_start, agent_id)
