-- uses: team_tags
WITH counts AS (SELECT week_start, tag_name, count(*) AS conversations FROM team_tags GROUP BY ALL)
SELECT
    tested.*,
    coalesce(sum(earlier.conversations), 0) / 4 AS baseline,
    tested.conversations / nullif(baseline, 0) AS ratio
FROM counts AS tested
LEFT JOIN counts AS earlier
    ON earlier.tag_name = tested.tag_name AND tested.week_start - earlier.week_start BETWEEN 7 AND 28
WHERE tested.week_start >= (SELECT min(week_start) + 28 FROM team_conversations)
GROUP BY tested.week_start, tested.tag_name, tested.conversations
HAVING tested.conversations >= greatest(3, 2 * baseline)
