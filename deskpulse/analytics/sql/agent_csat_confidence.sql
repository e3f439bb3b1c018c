-- uses: current_conversations
WITH agents AS (
    SELECT
        agent_id,
        agent_name,
        count(conversation_id) AS conversations,
        count(rating) AS rated,
        count(*) FILTER (rating >= 4) AS positive,
        positive / nullif(rated, 0) AS positive_share,
        1.96 ** 2 / nullif(rated, 0) AS spread,
        sqrt(positive_share * (1 - positive_share) * spread + spread ** 2 / 4) AS margin
    FROM support_agents LEFT JOIN current_conversations ON assignee_id = agent_id
    GROUP BY agent_id, agent_name
)
SELECT
    * EXCLUDE (spread, margin),
    if(positive_share = 0, 0, (positive_share + spread / 2 - margin) / (1 + spread)) AS share_low,
    (positive_share + spread / 2 + margin) / (1 + spread) AS share_high,
    CASE
        WHEN rated = 0 THEN 'no_data'
        WHEN share_low > 0.7 THEN 'above'
        WHEN share_high < 0.7 THEN 'below'
        ELSE 'unclear'
    END AS verdict
FROM agents
