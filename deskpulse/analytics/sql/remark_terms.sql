-- uses: team_conversations
SELECT
    term,
    count(*) AS remarks,
    count(*) FILTER (rating < 4) AS unhappy,
    100 * unhappy / remarks AS unhappy_pct,
    avg(rating) AS avg_rating
FROM (
    SELECT rating, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(remark)), '\pL{3,}'))) AS term
    FROM team_conversations
    WHERE rating IS NOT NULL
)
GROUP BY term
