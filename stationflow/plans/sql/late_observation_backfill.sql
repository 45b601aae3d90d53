-- uses: observation_records, reports
SELECT stationId, observationTime, tempInDegC, (day_asked - observationTime::DATE)::INTEGER AS days_late, ingestionDatetime
FROM observation_records
ANTI JOIN (
    SELECT stationId, observationTime FROM reports
    UNION SELECT stationId, observationTime FROM observation_records WHERE observationTime::DATE = day_asked
) USING (stationId, observationTime)
WHERE stationId IS NOT NULL AND observationTime::DATE < day_asked
QUALIFY row_number() OVER (PARTITION BY stationId, observationTime ORDER BY run_ts DESC, response_id DESC, pos DESC) = 1
