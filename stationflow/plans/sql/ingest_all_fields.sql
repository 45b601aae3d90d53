-- uses: due_records
WITH landed AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, run_ts) AS landed_rows
    FROM due_records
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY endpoint, CASE WHEN endpoint = 'observation' THEN run_ts::DATE END)
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(record) || ['ingestionDatetime'])) AS column_name FROM landed
)
SELECT
    endpoint AS entity, ingestionDatetime, column_name, landed_rows,
    count(*) FILTER (column_name = 'ingestionDatetime' OR (record ->> ('/' || column_name)) <> '') AS filled_cells
FROM fields
GROUP BY ALL
