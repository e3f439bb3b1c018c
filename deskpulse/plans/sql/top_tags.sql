-- uses: conversation_tags
SELECT tag_name, row_number() OVER (ORDER BY count(*) DESC, tag_name)::INTEGER AS tag_rank, count(*) AS total
FROM conversation_tags
WHERE week_start IS NOT NULL
GROUP BY tag_name
QUALIFY tag_rank <= 5
