-- One temperature per station and time: the one landed last, and of several the highest.
-- uses: reports
SELECT stationId, observationTime, tempInDegC
FROM reports
WHERE tempInDegC IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationId, observationTime ORDER BY ingestionDatetime DESC, tempInDegC DESC) = 1
