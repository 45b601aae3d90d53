-- uses: reports
SELECT DISTINCT stationId, observationTime, elevationInMeter, tempInDegC, windSpeedInKmpH, relHumidityInPct FROM reports
