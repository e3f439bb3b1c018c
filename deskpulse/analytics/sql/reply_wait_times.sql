-- uses: current_events
WITH numbered AS (
    SELECT *, row_number() OVER in_order AS place, lag(sender) OVER in_order AS previous_sender
    FROM current_events
    WHERE sender IN ('user', 'admin')
    WINDOW in_order AS (PARTITION BY conversation_id ORDER BY created_at, event_id)
),
starts AS (
    SELECT
        *,
        min(place) FILTER (sender = 'admin') OVER (PARTITION BY conversation_id ORDER BY place DESC) AS answer_place,
        count(*) OVER (PARTITION BY conversation_id) AS messages
    FROM numbered
    QUALIFY sender = 'user' AND previous_sender IS DISTINCT FROM 'user'
)
SELECT
    starts.event_id,
    starts.conversation_id,
    row_number() OVER (PARTITION BY starts.conversation_id ORDER BY starts.place) AS wait_no,
    starts.created_at AS started_at,
    coalesce(answer_place, messages + 1) - starts.place AS customer_messages,
    answer.created_at AS answered_at,
    answer.author_id AS responder_id,
    date_diff('microsecond', started_at, answered_at) / 1e6 AS wait_seconds
FROM starts
LEFT JOIN numbered AS answer ON answer.conversation_id = starts.conversation_id AND answer.place = answer_place
