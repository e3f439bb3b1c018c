-- uses: team_conversations
WITH meetings AS (SELECT DISTINCT id, week_start AS reported_week FROM parsed_conversations),
snapshots AS (
    SELECT id, week_start, rating, assignee_id
    FROM parsed_conversations JOIN meetings USING (id)
    WHERE _sdc_batched_at <= reported_week + INTERVAL 7 DAY + INTERVAL 8 HOUR
    QUALIFY week_start = reported_week AND row_number() OVER (
        PARTITION BY id, reported_week ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC
    ) = 1
)
SELECT
    week_start,
    count(seen.id) AS conversations_then,
    count(seen.rating) AS rated_then,
    count(*) FILTER (seen.rating >= 4) AS positive_then,
    count(final.id) AS conversations_final,
    count(final.rating) AS rated_final,
    count(*) FILTER (final.rating >= 4) AS positive_final,
    count(*) FILTER (seen.id IS NULL) AS added,
    count(*) FILTER (final.id IS NULL) AS dropped
FROM (SELECT * FROM snapshots WHERE assignee_id IN (SELECT agent_id FROM support_agents)) AS seen
FULL JOIN team_conversations AS final USING (id, week_start)
WHERE week_start IS NOT NULL
GROUP BY week_start
