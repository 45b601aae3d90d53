-- The office records that a linked county of the same run links to.
-- uses: linked_counties
SELECT o.*
FROM records o
SEMI JOIN linked_counties c ON c.run_ts = o.run_ts AND right(c.record ->> 'forecastOffice', 3) = o.request_key
WHERE o.endpoint = 'office'
