-- uses: team_conversations, current_events
SELECT
    conversation_id, week_start, agent_id, agent_name, rating::INTEGER AS stars, remark,
    list_sort(list_distinct(tag_names)) AS tag_names,
    count(*) FILTER (sender = 'user') AS customer_messages,
    count(*) FILTER (sender = 'admin') AS agent_messages,
    count(*) FILTER (part_group = 'Assignment') AS assignments
FROM team_conversations LEFT JOIN current_events USING (conversation_id)
WHERE rating IN (1, 2)
GROUP BY ALL
