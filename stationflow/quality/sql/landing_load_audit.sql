-- uses: observations
WITH dated AS (
    SELECT
        *,
        try_strptime(file_day, '%Y%m%d')::DATE AS file_date,
        ingestionDatetime = max(ingestionDatetime) OVER (PARTITION BY file_day) AS is_current
    FROM observations
    WHERE regexp_full_match(file_day, '\d{8}')
),
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM dated
)
SELECT
    file_date,
    count(DISTINCT ingestionDatetime) AS landings,
    count(file_day) AS landed_rows,
    max(ingestionDatetime) AS last_landed,
    count(*) FILTER (is_current) AS current_rows,
    current_rows - count(DISTINCT (
        file_day, station, observationTime, elevation, temperature, wind_speed, relative_humidity, text_description
    )) FILTER (is_current) AS repeated_rows,
    count(DISTINCT stationId) FILTER (is_current) AS stations,
    count(*) FILTER (is_current AND obs_date < file_date) AS late_rows,
    count(*) FILTER (is_current AND obs_date IS NULL) AS undated_rows
FROM calendar LEFT JOIN dated USING (file_date)
GROUP BY file_date
