-- uses: archive_rows
WITH counted AS (
    SELECT
        file_path,
        array_to_string(header, ',') AS header_text,
        count(*) FILTER (kind = 'good') AS good_rows,
        count(*) FILTER (kind = 'repeated') AS repeated_headers,
        count(*) FILTER (kind = 'ragged') AS ragged_rows,
        coalesce(header, []) AS names
    FROM observation_files LEFT JOIN archive_rows USING (file_path)
    GROUP BY ALL
),
usual AS (
    SELECT header_text FROM counted WHERE header_text IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, header_text LIMIT 1
)
SELECT
    file_path, header_text AS header, good_rows, repeated_headers, ragged_rows,
    coalesce(array_to_string([
        name
        FOR name IN ['timestamp', 'station', 'elevation', 'temperature', 'windSpeed', 'relativeHumidity', 'ingestionDatetime']
        IF NOT list_contains(names, name)
    ], ','), '') AS missing_columns,
    NOT coalesce(header_text = (SELECT header_text FROM usual), false) AS drifted
FROM counted
