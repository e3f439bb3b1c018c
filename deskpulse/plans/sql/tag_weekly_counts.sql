-- uses: conversation_tags
SELECT
    week_start,
    tag_name,
    count(*) AS occurrences,
    100 * occurrences / sum(occurrences) OVER (PARTITION BY week_start) AS share_pct,
    row_number() OVER (PARTITION BY week_start ORDER BY occurrences DESC, tag_name)::INTEGER AS week_rank,
    week_rank <= 5 AS in_top_five
FROM conversation_tags
WHERE week_start IS NOT NULL
GROUP BY week_start, tag_name
