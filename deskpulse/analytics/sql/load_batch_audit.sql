WITH loaded_rows AS (
    SELECT 'raw_conversations' AS table_name, id, _sdc_sequence, _sdc_extracted_at, _sdc_batched_at
    FROM raw_conversations
    UNION ALL SELECT 'raw_parts', id, _sdc_sequence, _sdc_extracted_at, _sdc_batched_at FROM raw_parts
),
classified AS (
    SELECT
        *,
        CASE
            WHEN id IS NULL THEN 'null_id'
            WHEN lag(_sdc_sequence) OVER in_order = _sdc_sequence THEN 'copy'
            WHEN row_number() OVER in_order = 1 THEN 'new'
            WHEN max(_sdc_extracted_at) OVER in_order > coalesce(_sdc_extracted_at, '-infinity') THEN 'stale'
            ELSE 'update'
        END AS class
    FROM loaded_rows
    WINDOW in_order AS (PARTITION BY table_name, id ORDER BY _sdc_sequence)
)
SELECT
    table_name,
    _sdc_batched_at::DATE AS load_date,
    count(*) AS loaded,
    count(*) FILTER (class = 'null_id') AS null_ids,
    count(*) FILTER (class = 'copy') AS copies,
    count(*) FILTER (class = 'new') AS new_ids,
    count(*) FILTER (class = 'stale') AS stale,
    count(*) FILTER (class = 'update') AS updates,
    max(date_diff('second', _sdc_extracted_at, _sdc_batched_at)) AS max_delay_seconds
FROM classified
GROUP BY ALL
