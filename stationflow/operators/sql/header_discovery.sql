-- uses: headers
SELECT endpoint, run_ts, (generate_subscripts(names, 1) - 1)::INTEGER AS column_pos, unnest(names) AS column_name
FROM (SELECT *, [name FOR name IN header IF name <> 'ingestionDatetime'] || ['ingestionDatetime'] AS names FROM headers)
