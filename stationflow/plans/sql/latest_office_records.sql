-- The records that make up the final office snapshot. Their JSON is compared by content, not by text.
-- uses: linked_offices
SELECT record::VARCHAR AS record, ingestionDatetime FROM linked_offices QUALIFY run_ts = max(run_ts) OVER ()
