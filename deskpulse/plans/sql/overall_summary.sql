-- uses: team_facts
SELECT
    (SELECT count(*) FROM conversation_facts) AS all_conversations,
    count(*) AS team_conversations,
    count(DISTINCT week_start) AS weeks,
    count(*) FILTER (has_reply) AS replied,
    count(csat_rating) AS rated,
    round(1000 * replied / nullif(team_conversations, 0)) / 10 AS reply_pct,
    round(1000 * rated / nullif(team_conversations, 0)) / 10 AS rating_pct,
    round(1000 * count(*) FILTER (timed_seconds <= 300) / nullif(replied, 0)) / 10 AS sla_pct,
    round(1000 * count(*) FILTER (csat_positive) / nullif(rated, 0)) / 10 AS positive_pct,
    round(median(timed_tenths)) / 10 AS median_frt_min,
    round(sum(timed_tenths) / count(timed_tenths)) / 10 AS mean_frt_min,
    round(100 * sum(csat_rating) / rated) / 100 AS avg_rating
FROM team_facts
