-- uses: team_facts
WITH running AS (
    SELECT
        isoyear(week_start)::INTEGER AS year,
        week_start,
        (sum(count(*)) OVER so_far)::BIGINT AS conversations,
        (sum(count(csat_rating)) OVER so_far)::BIGINT AS rated,
        (sum(count(*) FILTER (csat_positive)) OVER so_far)::BIGINT AS positive,
        (sum(count(*) FILTER (has_reply)) OVER so_far)::BIGINT AS replied,
        (sum(count(*) FILTER (timed_seconds <= 300)) OVER so_far)::BIGINT AS within_sla
    FROM team_facts
    WHERE week_start IS NOT NULL
    GROUP BY week_start
    WINDOW so_far AS (PARTITION BY isoyear(week_start) ORDER BY week_start)
)
SELECT
    *,
    100 * positive / nullif(rated, 0) AS positive_pct,
    100 * within_sla / nullif(replied, 0) AS sla_pct,
    positive_pct >= 70 AS meets_csat_goal,
    sla_pct >= 40 AS meets_sla_goal
FROM running
