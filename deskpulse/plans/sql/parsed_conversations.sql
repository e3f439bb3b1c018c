-- Every loaded conversation row with the fields of its JSON columns.
WITH documents AS (
    SELECT
        *,
        CASE WHEN json_valid(assignee) THEN assignee ->> '$.id' END AS assignee_text,
        CASE WHEN json_valid(conversation_rating) THEN conversation_rating::JSON END AS rating_json,
        CASE WHEN json_valid(tags) THEN json_extract(tags, '$[*].name') ELSE [] END AS name_values
    FROM raw_conversations
)
SELECT
    * EXCLUDE (assignee_text, rating_json, name_values),
    id AS conversation_id,
    date_trunc('week', created_at)::DATE AS week_start,
    TRY_CAST(regexp_extract(assignee_text, '^\s*[+-]?\d+\s*$') AS BIGINT) AS assignee_id,
    TRY_CAST(regexp_extract(assignee, '^\s*[+-]?\d+\s*$') AS BIGINT) AS bare_assignee_id,
    TRY_CAST(regexp_extract(rating_json ->> '$.rating', '^[\s\d.eE+-]+$') AS DOUBLE) AS rating,
    TRY_CAST(round(rating) AS INTEGER) AS whole_rating,
    CASE WHEN json_type(rating_json, '$.remark') = 'VARCHAR' THEN rating_json ->> '$.remark' END AS remark,
    [name ->> '$' FOR name IN name_values IF json_type(name) = 'VARCHAR' AND (name ->> '$') <> ''] AS tag_list,
    [name FOR name IN tag_list IF regexp_matches(name, '[^\t-\r\x{85}\pZ]')] AS tag_names
FROM documents
