SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY edited_at DESC, edit_id DESC) = 1 AS is_last
FROM roster_edits
WHERE agent_id IS NOT NULL
    AND edited_at IS NOT NULL
    AND (edit_kind = 'remove' OR edit_kind = 'upsert' AND length(agent_name) <= 100)
