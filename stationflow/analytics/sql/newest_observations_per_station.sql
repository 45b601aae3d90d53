-- uses: reports
SELECT
    stationId,
    obs_date,
    row_number() OVER (
        PARTITION BY stationId, obs_date
        ORDER BY observationTime DESC, ingestionDatetime DESC, tempInDegC DESC NULLS LAST
    )::INTEGER AS recency,
    observationTime,
    tempInDegC,
    ingestionDatetime,
    count(*) OVER (PARTITION BY stationId, obs_date) AS day_rows
FROM reports
QUALIFY recency <= 100
