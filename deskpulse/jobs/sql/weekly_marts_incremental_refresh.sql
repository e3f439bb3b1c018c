-- uses: parsed_conversations, parsed_events
-- Two full builds, one over all rows and one over the rows up to the cut.
WITH cut AS (SELECT max(_sdc_batched_at) - INTERVAL 14 DAY FROM raw_conversations),
conversation_states AS (
    SELECT *
    FROM (
        SELECT *, unnest(if(_sdc_batched_at <= (FROM cut), [false, true], [true])) AS is_final
        FROM parsed_conversations
    )
    QUALIFY row_number() OVER (
        PARTITION BY is_final, id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC
    ) = 1
),
message_states AS (
    SELECT *
    FROM (
        SELECT *, unnest(if(_sdc_batched_at <= (FROM cut), [false, true], [true])) AS is_final
        FROM parsed_events
        WHERE sender <> 'bot'
    )
    QUALIFY row_number() OVER (
        PARTITION BY is_final, id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC
    ) = 1
),
firsts AS (
    SELECT
        is_final,
        conversation_id,
        min(created_at) FILTER (sender = 'user') AS asked_at,
        min(created_at) FILTER (sender = 'admin') AS answered_at
    FROM message_states
    GROUP BY ALL
),
builds AS (
    SELECT
        is_final,
        week_start,
        [
            count(*),
            count(whole_rating),
            count(*) FILTER (whole_rating >= 4),
            count(answered_at),
            count(*) FILTER (date_diff('second', asked_at, answered_at) BETWEEN 1 AND 300)
        ] AS counts
    FROM conversation_states LEFT JOIN firsts USING (is_final, conversation_id)
    WHERE week_start IS NOT NULL AND assignee_id IN (SELECT agent_id FROM support_agents)
    GROUP BY is_final, week_start
),
weeks AS (
    SELECT
        week_start,
        coalesce(max(counts) FILTER (is_final), [0, 0, 0, 0, 0]) AS final,
        coalesce(max(counts) FILTER (NOT is_final), [0, 0, 0, 0, 0]) AS earlier
    FROM builds
    GROUP BY week_start
)
SELECT
    week_start,
    final[1] AS conversations, final[2] AS rated, final[3] AS positive, final[4] AS replied, final[5] AS within_sla,
    earlier[1] AS conversations_before,
    final <> earlier AS changed
FROM weeks
