-- uses: series
WITH hot_days AS (
    SELECT stationId, observationTime::DATE AS obs_date, max(tempInDegC) AS high FROM series GROUP BY 1, 2 HAVING high >= 35
)
SELECT stationId, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INTEGER AS spell_days, max(high) AS peak_temp
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY stationId ORDER BY obs_date)::INTEGER AS spell FROM hot_days)
GROUP BY stationId, spell
HAVING spell_days >= 3
