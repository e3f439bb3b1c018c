-- uses: latest_conversations
SELECT * FROM latest_conversations WHERE id IS NOT NULL
