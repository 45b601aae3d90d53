-- Every distinct nested cell, with its JSON document if it is well-formed, and the entries of a quantity.
WITH texts AS (
    SELECT unnest([elevation, temperature, wind_speed, relative_humidity]) AS cell FROM landed_observations
    UNION
    SELECT address FROM landed_offices
    UNION
    SELECT replace(unnest(regexp_extract_all(file_text, '"((?:[^"]|"")*)"', 1)), '""', '"') FROM observation_files
),
tokenized AS (
    SELECT cell, regexp_extract_all(cell, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z]+|[^'"A-Za-z]+|.$$) AS tokens
    FROM texts
    WHERE cell IS NOT NULL
),
respelled AS (
    SELECT cell, CASE WHEN json_valid(cell) THEN cell ELSE array_to_string([
        CASE
            WHEN token[1] IN ('''', '"') AND length(token) > 1 THEN to_json(coalesce(array_to_string([
                CASE
                    WHEN piece[1] <> '\' THEN piece
                    WHEN length(piece) > 2 THEN try(chr(('0x' || piece[3:])::INTEGER))
                    ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9))
                END
                FOR piece IN regexp_extract_all(token[2:-2], '\\x..|\\u....|\\U........|\\.|[^\\]+')
            ], ''), ''))::VARCHAR
            WHEN token = 'None' THEN 'null'
            WHEN token IN ('True', 'False') THEN lower(token)
            ELSE token
        END
        FOR token IN tokens
    ], '') END AS text
    FROM tokenized
),
documents AS (
    SELECT cell, CASE WHEN json_valid(text) AND ltrim(text)[1] = '{' THEN text END AS doc FROM respelled
)
SELECT
    cell,
    doc,
    doc ->> 'unitCode' AS unitCode,
    CASE WHEN json_type(doc, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> 'value')::DOUBLE END AS reading,
    doc ->> 'qualityControl' AS qualityControl
FROM documents
