-- uses: valid_roster_edits, conversation_facts
WITH agents AS (
    SELECT
        agent_id,
        if(edit_kind = 'upsert', edit.agent_name, known.agent_name) AS agent_name,
        CASE
            WHEN edit_kind = 'remove' THEN 'removed'
            WHEN known.agent_id IS NULL THEN 'added'
            WHEN edit.agent_name <> known.agent_name THEN 'renamed'
            ELSE 'unchanged'
        END AS change
    FROM support_agents AS known
    FULL JOIN (SELECT * FROM valid_roster_edits WHERE is_last) AS edit USING (agent_id)
    WHERE known.agent_id IS NOT NULL OR edit_kind = 'upsert'
)
SELECT
    agent_id, agent_name, change,
    count(assignee_id) AS conversations,
    count(csat_rating) AS rated,
    count(*) FILTER (frt_seconds BETWEEN 1 AND 300) AS within_sla
FROM agents LEFT JOIN conversation_facts ON assignee_id = agent_id AND change <> 'removed'
GROUP BY ALL
