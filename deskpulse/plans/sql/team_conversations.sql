-- uses: current_conversations
SELECT * FROM current_conversations JOIN support_agents ON assignee_id = agent_id
