-- uses: team_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS carriers FROM team_tags)
SELECT
    a.tag_name AS tag_a,
    b.tag_name AS tag_b,
    count(*) AS together,
    a.carriers AS count_a,
    b.carriers AS count_b,
    together * (SELECT count(DISTINCT conversation_id) FROM team_tags) / (count_a * count_b) AS lift
FROM counted AS a JOIN counted AS b ON a.conversation_id = b.conversation_id AND a.tag_name < b.tag_name
GROUP BY tag_a, tag_b, count_a, count_b
HAVING together >= 2
