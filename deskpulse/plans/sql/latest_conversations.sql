-- uses: parsed_conversations
-- The latest version of every conversation id, where null is an id too.
SELECT *, coalesce(assignee_id IN (SELECT agent_id FROM support_agents), false) AS is_support
FROM parsed_conversations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC NULLS LAST, _sdc_sequence DESC) = 1
