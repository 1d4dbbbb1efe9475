-- The numbered, differing regional names of the raw delivery's qualifying movies.
-- uses: delivered_catalog
SELECT *
FROM delivered_catalog
WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL
QUALIFY bool_or(isOriginalTitle = 1) OVER (PARTITION BY titleId)
    AND isOriginalTitle <> 1 AND title <> originalTitle AND ordering IS NOT NULL
