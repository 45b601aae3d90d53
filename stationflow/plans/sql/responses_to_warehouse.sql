-- uses: wanted_observations
SELECT
    observationTime, right(nullif(station, ''), 5) AS stationId,
    elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime
FROM wanted_observations
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY day_asked)
