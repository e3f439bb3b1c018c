-- uses: layered_staged_conversations
SELECT
    week_start,
    day_of_week_iso,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][day_of_week_iso] AS day_label,
    hour_of_day,
    count(*) AS conversation_count
FROM layered_staged_conversations
WHERE assignee_id IN (SELECT agent_id FROM support_agents)
GROUP BY ALL
