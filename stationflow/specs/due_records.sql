-- The records that each run lands when it has no limits.
-- uses: linked_offices, wanted_observations
SELECT endpoint, run_ts, ingestionDatetime, record FROM station_records
UNION ALL SELECT endpoint, run_ts, ingestionDatetime, record FROM linked_counties
UNION ALL SELECT endpoint, run_ts, ingestionDatetime, record FROM linked_offices
UNION ALL SELECT endpoint, run_ts, ingestionDatetime, record FROM wanted_observations
