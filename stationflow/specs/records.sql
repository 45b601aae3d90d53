-- Every record, with its run's stamp.
-- uses: elements
SELECT * EXCLUDE (element), date_trunc('second', run_ts) AS ingestionDatetime FROM elements WHERE record IS NOT NULL
