-- uses: team_facts, latest_conversations
WITH facts AS (
    SELECT team_facts.*, coalesce(latest.tag_names[1], '') AS topic
    FROM team_facts
    JOIN latest_conversations AS latest ON team_facts.conversation_id IS NOT DISTINCT FROM latest.conversation_id
    WHERE team_facts.week_start IS NOT NULL
),
outcomes AS (
    SELECT week_start AS own_week, agent_id, topic, 'sla' AS metric, coalesce(timed_seconds <= 300, false) AS hit
    FROM facts WHERE has_reply
    UNION ALL
    SELECT week_start, agent_id, topic, 'csat', csat_rating >= 4 FROM facts WHERE csat_rating IS NOT NULL
),
weeks AS (
    SELECT metric, own_week AS week_start, lag(own_week) OVER (PARTITION BY metric ORDER BY own_week) AS previous_week
    FROM (SELECT DISTINCT metric, own_week FROM outcomes)
),
counts AS (
    SELECT
        week_start, metric, factor, if(factor = 'agent', agent_id::VARCHAR, topic) AS level, previous_week,
        count(*) FILTER (own_week = week_start) AS cases,
        count(*) FILTER (own_week = week_start AND hit) AS hits,
        count(*) FILTER (own_week = previous_week) AS previous_cases,
        count(*) FILTER (own_week = previous_week AND hit) AS previous_hits
    FROM outcomes JOIN weeks USING (metric), unnest(['agent', 'topic']) AS factors (factor)
    WHERE previous_week IS NOT NULL AND own_week IN (week_start, previous_week)
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        cases / sum(cases) OVER team AS share_now,
        previous_cases / sum(previous_cases) OVER team AS share_then,
        if(cases > 0, hits / cases, previous_hits / previous_cases) AS rate_now,
        if(previous_cases > 0, previous_hits / previous_cases, hits / cases) AS rate_then,
        sum(hits) OVER team / sum(cases) OVER team AS team_now,
        sum(previous_hits) OVER team / sum(previous_cases) OVER team AS team_then
    FROM counts
    WINDOW team AS (PARTITION BY week_start, metric, factor)
)
SELECT
    week_start, metric, factor, level, previous_week, cases, hits, previous_cases, previous_hits,
    50 * (rate_now - rate_then) * (share_now + share_then) AS rate_effect,
    50 * (share_now - share_then) * (rate_now + rate_then - team_now - team_then) AS mix_effect
FROM rates
