-- uses: latest_conversations
WITH team AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY week_start) AS in_week,
        if(whole_rating NOT BETWEEN 1 AND 5, 'other', whole_rating::VARCHAR) AS stars
    FROM latest_conversations
    WHERE is_support
),
marts AS (
    SELECT 'tags' AS mart, week_start, item, count(*) AS conversations, max(in_week) AS base
    FROM team, unnest(list_distinct(tag_names)) AS names (item)
    GROUP BY week_start, item
    UNION ALL
    SELECT 'ratings', week_start, item, count(*) FILTER (stars = item), count(stars)
    FROM team, unnest(['1', '2', '3', '4', '5', 'other']) AS items (item)
    GROUP BY week_start, item
)
SELECT *, 100 * conversations / nullif(base, 0) AS share_pct FROM marts
