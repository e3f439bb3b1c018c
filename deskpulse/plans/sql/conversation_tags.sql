-- uses: parsed_conversations
SELECT conversation_id, week_start, unnest(tag_names) AS tag_name
FROM parsed_conversations
WHERE assignee_id IN (SELECT agent_id FROM support_agents)
