-- uses: layered_rows
-- The layered model's figures per week and agent and, with a null agent, per week.
SELECT
    week_start, assignee_id, agent_name,
    count(*) AS total_conversations,
    count(*) FILTER (state = 'closed') AS closed_conversations,
    count(*) FILTER (is_open) AS open_conversations,
    count(csat_rating) AS rated_conversations,
    round(100 * sum(csat_rating) / rated_conversations) / 100 AS avg_csat,
    round(1000 * rated_conversations / total_conversations) / 10 AS csat_response_rate_pct,
    count(*) FILTER (seconds <= 300) AS conversations_sla_met,
    round(1000 * conversations_sla_met / nullif(count(replies), 0)) / 10 AS pct_sla_met,
    round(median(tenths)) / 10 AS median_first_response_min,
    round(sum(tenths) / count(tenths)) / 10 AS avg_first_response_min
FROM layered_rows
WHERE agent_id IS NOT NULL
GROUP BY GROUPING SETS ((week_start), (week_start, assignee_id, agent_name))
