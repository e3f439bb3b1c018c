-- uses: team_facts
SELECT
    CASE
        WHEN NOT has_reply THEN 'no_reply'
        WHEN timed_seconds IS NULL THEN 'no_valid_time'
        WHEN timed_seconds <= 300 THEN 'within_5m'
        WHEN timed_seconds <= 900 THEN 'within_15m'
        WHEN timed_seconds <= 3600 THEN 'within_1h'
        WHEN timed_seconds <= 28800 THEN 'within_8h'
        ELSE 'slower'
    END AS band,
    count(*) AS conversations,
    count(csat_rating) AS rated,
    100 * rated / conversations AS rating_pct,
    100 * count(*) FILTER (csat_positive) / nullif(rated, 0) AS positive_pct,
    avg(csat_rating) AS avg_rating
FROM team_facts
GROUP BY band
