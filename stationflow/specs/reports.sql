-- The observations that name their station and time.
-- uses: observations
SELECT * FROM observations WHERE station IS NOT NULL AND observationTime IS NOT NULL
