-- The records of both exports with their status and, if they are readable, their fields, id and UTC time.
WITH records AS (
    SELECT 'conversations' AS export, 18 AS width, 1 AS id_place, 3 AS time_place, * FROM export_conversations
    UNION ALL SELECT 'events', 17, 2, 8, * FROM export_parts
),
split AS (
    SELECT
        *,
        regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS quoted,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN quoted] AS fields
    FROM records
),
timed AS (
    SELECT
        *,
        regexp_extract(
            fields[time_place],
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d:\d\d))?$',
            ['wall', 'sign', 'shift']
        ) AS pieces,
        TRY_CAST(pieces['wall'] AS TIMESTAMP)
            - if(pieces['sign'] = '-', -1, 1) * coalesce(nullif(pieces['shift'], ''), '00:00')::INTERVAL AS utc_time
    FROM split
)
SELECT
    export,
    record_id,
    CASE
        WHEN len(quoted) <> width OR array_to_string(quoted, ',') <> regexp_replace(csv_text, '\r?\n$', '')
            THEN 'malformed'
        WHEN fields[1] = 'ID' THEN 'header'
        WHEN fields[time_place] IS NOT NULL AND utc_time IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN fields END AS accepted,
    nullif(regexp_extract(accepted[id_place], '^ *0*(\d+)(?:\.0+)? *$', 1), '') AS conversation_id,
    CASE WHEN status = 'ok' THEN utc_time END AS created_at
FROM timed
