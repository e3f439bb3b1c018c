-- uses: team_facts
SELECT
    week_start,
    agent_name,
    count(*) AS conversations,
    count(*) FILTER (is_priority) AS priority_conversations,
    count(csat_rating) AS rated,
    round(100 * sum(csat_rating) / rated) / 100 AS avg_rating,
    round(1000 * count(*) FILTER (csat_positive) / nullif(rated, 0)) / 10 AS positive_pct,
    round(median(timed_tenths)) / 10 AS median_frt_min,
    round(1000 * count(*) FILTER (timed_seconds <= 300) / nullif(count(first_admin_at), 0)) / 10 AS sla_pct,
    row_number() OVER (ORDER BY week_start DESC NULLS LAST, conversations DESC, agent_name)::INTEGER AS position
FROM team_facts JOIN support_agents USING (agent_id)
GROUP BY week_start, agent_name
