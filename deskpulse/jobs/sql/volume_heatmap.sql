-- uses: team_facts
SELECT day_of_week, hour_of_day, count(*) AS conversations FROM team_facts GROUP BY ALL
