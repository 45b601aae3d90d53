-- uses: observation_records
SELECT
    response_id, pos, observationTime, stationId,
    elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct, ingestionDatetime
FROM observation_records
