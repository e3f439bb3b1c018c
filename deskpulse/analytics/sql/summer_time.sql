-- Paris is one hour ahead of UTC, and two from 01:00 UTC on the last Sunday of March to that of October.
SELECT
    march - dayofweek(march)::INTEGER + INTERVAL 1 HOUR AS starts_at,
    october - dayofweek(october)::INTEGER + INTERVAL 1 HOUR AS ends_at
FROM (SELECT make_date(range, 3, 31) AS march, make_date(range, 10, 31) AS october FROM range(1996, 2100))
