-- uses: valid_roster_edits
SELECT 'null_id' AS rule, count(*) AS violations, min(edit_id) AS first_edit_id
FROM roster_edits WHERE agent_id IS NULL
UNION ALL SELECT 'null_time', count(*), min(edit_id) FROM roster_edits WHERE edited_at IS NULL
UNION ALL SELECT 'bad_kind', count(*), min(edit_id)
FROM roster_edits WHERE edit_kind IS NULL OR edit_kind NOT IN ('upsert', 'remove')
UNION ALL SELECT 'null_name', count(*), min(edit_id)
FROM roster_edits WHERE edit_kind = 'upsert' AND agent_name IS NULL
UNION ALL SELECT 'long_name', count(*), min(edit_id)
FROM roster_edits WHERE edit_kind = 'upsert' AND length(agent_name) > 100
UNION ALL SELECT 'superseded', count(*), min(edit_id) FROM valid_roster_edits WHERE NOT is_last
UNION ALL SELECT 'unknown_removal', count(*), min(edit_id)
FROM valid_roster_edits WHERE edit_kind = 'remove' AND agent_id NOT IN (SELECT agent_id FROM support_agents)
