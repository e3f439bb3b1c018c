-- uses: team_facts, business_hours_response
SELECT
    week_start,
    agent_id,
    count(*) AS conversations,
    count(*) FILTER (has_reply) AS replied,
    count(*) FILTER (NOT asked_in_hours) AS asked_out_of_hours,
    count(*) FILTER (timed_seconds <= 300) AS within_sla,
    count(*) FILTER (business_sla_met) AS within_business_sla,
    100 * within_sla / nullif(replied, 0) AS sla_pct,
    100 * within_business_sla / nullif(replied, 0) AS business_sla_pct,
    median(business_seconds) AS median_business_seconds
FROM team_facts LEFT JOIN business_hours_response USING (conversation_id)
WHERE week_start IS NOT NULL
GROUP BY GROUPING SETS ((week_start, agent_id), (week_start))
