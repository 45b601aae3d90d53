-- uses: wanted_observations
SELECT
    strftime(day_asked, '%Y%m%d') AS file_day, nullif(station, '') AS station, observationTime,
    tempInDegC AS temperature_value, ingestionDatetime
FROM wanted_observations
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY day_asked)
    AND row_number() OVER (PARTITION BY run_ts, request_key ORDER BY observationTime DESC, response_id, pos) <= 100
