-- uses: team_facts
-- The calendar is cut at every opening and closing, and a wait adds up its overlaps with the open pieces.
WITH intervals AS (
    SELECT date_trunc('second', opens_at) AS opens_at, date_trunc('second', closes_at) AS closes_at
    FROM business_calendar
),
pieces AS (
    SELECT edge AS piece_start, lead(edge) OVER (ORDER BY edge) AS piece_end
    FROM (SELECT opens_at AS edge FROM intervals UNION SELECT closes_at FROM intervals)
),
open_pieces AS (
    SELECT * FROM pieces SEMI JOIN intervals ON opens_at <= piece_start AND piece_start < closes_at
),
covered AS (
    SELECT
        conversation_id,
        sum(date_diff('second', greatest(piece_start, first_user_at), least(piece_end, first_admin_at))) AS seconds,
        bool_or(piece_start <= first_user_at) AS starts_open
    FROM team_facts JOIN open_pieces ON piece_start <= first_admin_at AND first_user_at < piece_end
    GROUP BY conversation_id
)
SELECT
    conversation_id,
    frt_seconds,
    coalesce(seconds, 0)::BIGINT AS business_seconds,
    coalesce(starts_open, false) AS asked_in_hours,
    sla_met,
    business_seconds <= 300 AS business_sla_met
FROM team_facts LEFT JOIN covered USING (conversation_id)
WHERE frt_seconds > 0
