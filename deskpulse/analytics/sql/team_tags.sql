-- uses: team_conversations
-- One row per current team conversation and different tag name on it.
SELECT conversation_id, week_start, unnest(list_distinct(tag_names)) AS tag_name FROM team_conversations
