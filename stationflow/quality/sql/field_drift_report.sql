-- uses: headers
SELECT
    endpoint, run_ts, field_name, run_records, count(*) AS present,
    count(*) FILTER (json_type(record, '/' || field_name) = 'NULL') AS null_values,
    list_contains(header, field_name) AS in_header
FROM (SELECT endpoint, run_ts, record, unnest(json_keys(record)) AS field_name FROM records)
JOIN (SELECT endpoint, run_ts, count(*) AS run_records FROM records GROUP BY ALL) USING (endpoint, run_ts)
JOIN headers USING (endpoint, run_ts)
GROUP BY ALL
