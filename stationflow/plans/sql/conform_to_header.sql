-- uses: headers
SELECT
    response_id,
    pos,
    column_name,
    CASE coalesce(json_type(record, '/' || column_name), 'ABSENT')
        WHEN 'ABSENT' THEN 'missing'
        WHEN 'NULL' THEN 'empty'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS kind,
    CASE WHEN kind = 'string' THEN json_extract_string(record, '/' || column_name) END AS text_value
FROM records
JOIN (SELECT endpoint, run_ts, unnest(header) AS column_name FROM headers) USING (endpoint, run_ts)
WHERE endpoint = 'observation'
