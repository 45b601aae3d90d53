-- uses: archive_rows
WITH named AS (
    SELECT file_path, column_name, CASE WHEN kind = 'good' THEN nullif(content, '') END AS cell
    FROM (SELECT file_path, kind, unnest(header) AS column_name, unnest(row_cells) AS content FROM archive_rows)
    WHERE kind IN ('header', 'good')
)
SELECT
    column_name,
    count(DISTINCT file_path) AS files,
    count(cell) AS filled_cells,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)
            FILTER (cell IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
            FILTER (cell IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(
            regexp_full_match(cell, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            AND TRY_CAST(cell AS TIMESTAMPTZ) IS NOT NULL
        ) FILTER (cell IS NOT NULL) THEN 'timestamp'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM named
GROUP BY column_name
