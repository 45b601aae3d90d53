-- Every landed observation with its readings. Times are UTC without a zone.
-- uses: cells
SELECT
    o.*,
    make_timestamp(epoch_us(obs_timestamp)) AS observationTime,
    observationTime::DATE AS obs_date,
    regexp_extract(station, '[^/]*$') AS stationId,
    e.reading AS elevationInMeter,
    t.reading AS tempInDegC,
    w.reading AS windSpeedInKmpH,
    h.reading AS relHumidityInPct,
    make_timestamp(epoch_us(ingestion_datetime)) AS ingestionDatetime
FROM landed_observations o
LEFT JOIN cells e ON e.cell = o.elevation
LEFT JOIN cells t ON t.cell = o.temperature
LEFT JOIN cells w ON w.cell = o.wind_speed
LEFT JOIN cells h ON h.cell = o.relative_humidity
