-- uses: customer_contacts
WITH RECURSIVE links AS (
    SELECT a.conversation_id AS source, b.conversation_id AS target
    FROM customer_contacts AS a JOIN customer_contacts AS b USING (customer_id)
    WHERE list_has_any(a.tag_names, b.tag_names)
        AND b.created_at BETWEEN a.created_at - INTERVAL 168 HOUR AND a.created_at + INTERVAL 168 HOUR
),
reachable (origin, conversation_id) AS (
    SELECT conversation_id, conversation_id FROM customer_contacts
    UNION SELECT origin, target FROM reachable JOIN links ON source = conversation_id
)
SELECT
    origin AS conversation_id,
    min(conversation_id) AS issue_id,
    count(*) AS issue_size,
    min(created_at) AS issue_started_at
FROM reachable JOIN customer_contacts USING (conversation_id)
GROUP BY origin
