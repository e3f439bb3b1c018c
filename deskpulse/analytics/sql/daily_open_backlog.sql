-- uses: team_conversations, current_events
-- Each state lasts until the conversation's next one; a day counts the open states that reach past its end.
WITH dated AS (SELECT conversation_id, created_at AS opened_at FROM team_conversations WHERE created_at IS NOT NULL),
marks AS (
    SELECT conversation_id, opened_at, opened_at AS since, NULL AS event_id, true AS is_open FROM dated
    UNION ALL
    SELECT conversation_id, opened_at, created_at, event_id, part_group = 'Message'
    FROM dated JOIN current_events USING (conversation_id)
    WHERE created_at >= opened_at AND (part_group = 'Close' OR sender = 'user')
),
states AS (
    SELECT *, lead(since) OVER (PARTITION BY conversation_id ORDER BY since, event_id NULLS FIRST) AS until
    FROM marks
    QUALIFY is_open
),
days AS (
    SELECT unnest(generate_series(min(opened_at)::DATE, max(opened_at)::DATE, INTERVAL 1 DAY))::DATE AS report_date
    FROM dated
)
SELECT
    report_date,
    (SELECT count(*) FROM dated WHERE dated.opened_at::DATE = report_date) AS created,
    count(conversation_id) AS open_at_end,
    count(*) FILTER (report_date - opened_at::DATE > 7) AS open_over_week
FROM days
LEFT JOIN states ON since::DATE <= report_date AND report_date < coalesce(until::DATE, 'infinity')
GROUP BY report_date
