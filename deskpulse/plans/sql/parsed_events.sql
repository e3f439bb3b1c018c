-- Every loaded event row with the fields of its JSON columns.
WITH documents AS (
    SELECT
        *,
        CASE WHEN json_valid(author) THEN author::JSON END AS author_json,
        coalesce(CASE WHEN json_valid(assigned_to) THEN assigned_to ->> '$.id' END, assigned_to) AS target_text
    FROM raw_parts
)
SELECT
    * EXCLUDE (author_json, target_text),
    id AS event_id,
    author_json ->> '$.id' AS author_id,
    CASE WHEN json_type(author_json, '$.type') = 'VARCHAR' THEN author_json ->> '$.type' END AS author_type,
    CASE WHEN part_group = 'Message' THEN author_type END AS sender,
    TRY_CAST(regexp_extract(target_text, '^\s*[+-]?\d+\s*$') AS BIGINT) AS target_id
FROM documents
