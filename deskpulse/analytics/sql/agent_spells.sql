-- uses: assignment_spells
-- The spells of roster agents, where open ones end at the newest event.
SELECT
    conversation_id, agent_id, started_at,
    coalesce(ended_at, (SELECT max(created_at) FROM current_events)) AS ended_at
FROM assignment_spells JOIN support_agents ON holder_id = agent_id
