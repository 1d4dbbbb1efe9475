-- The catalog of the raw delivery.
-- uses: delivered_akas, delivered_basics
SELECT a.*, b.* EXCLUDE (tconst)
FROM delivered_akas a JOIN delivered_basics b ON a.titleId = b.tconst
