-- uses: parsed_conversations
SELECT conversation_id, agent_id, agent_name, rating::INTEGER AS stars, remark, _sdc_batched_at AS alerted_at
FROM parsed_conversations JOIN support_agents ON assignee_id = agent_id
WHERE id IS NOT NULL AND rating IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence) = 1
