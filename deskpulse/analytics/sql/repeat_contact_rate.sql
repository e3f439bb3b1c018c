-- uses: customer_contacts
SELECT
    contact.week_start,
    count(DISTINCT contact.conversation_id) AS conversations,
    count(DISTINCT contact.customer_id) AS customers,
    count(DISTINCT contact.conversation_id) FILTER (later.conversation_id IS NOT NULL) AS followed,
    count(DISTINCT contact.conversation_id) FILTER (list_has_any(contact.tag_names, later.tag_names))
        AS followed_same_tag,
    100 * followed / conversations AS repeat_pct
FROM customer_contacts AS contact
LEFT JOIN customer_contacts AS later
    ON later.customer_id = contact.customer_id
    AND later.created_at > contact.created_at
    AND later.created_at <= contact.created_at + INTERVAL 168 HOUR
WHERE contact.is_support AND contact.week_start IS NOT NULL AND contact.customer_id IS NOT NULL
GROUP BY contact.week_start
