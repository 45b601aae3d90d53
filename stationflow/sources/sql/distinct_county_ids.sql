-- uses: station_records
SELECT DISTINCT run_ts, right(county, 6) AS request_key FROM station_records WHERE county <> ''
