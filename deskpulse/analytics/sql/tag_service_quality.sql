-- uses: team_tags, team_facts
SELECT
    tag_name,
    count(*) AS conversations,
    count(csat_rating) AS rated,
    count(*) FILTER (has_reply) AS replied,
    100 * count(*) FILTER (csat_positive) / nullif(rated, 0) AS positive_pct,
    100 * count(*) FILTER (timed_seconds <= 300) / nullif(replied, 0) AS sla_pct,
    median(timed_seconds) AS median_frt_seconds
FROM team_tags JOIN team_facts USING (conversation_id)
GROUP BY tag_name
