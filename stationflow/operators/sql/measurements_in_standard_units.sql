-- uses: measurements
SELECT
    stationId, observationTime, quantity, unitCode, qualityControl, reading AS raw_value,
    CASE quantity || ' ' || unitCode
        WHEN 'elevation unit:m' THEN reading
        WHEN 'elevation unit:ft' THEN reading * 0.3048
        WHEN 'temperature unit:degC' THEN reading
        WHEN 'temperature unit:degF' THEN (reading - 32) / 1.8
        WHEN 'wind_speed unit:km_h' THEN reading
        WHEN 'wind_speed unit:m_s' THEN reading * 3.6
        WHEN 'relative_humidity unit:percent' THEN reading
    END AS standard_value
FROM measurements
WHERE reading IS NOT NULL
