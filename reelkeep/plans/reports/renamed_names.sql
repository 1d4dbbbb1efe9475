-- The differing regional names of timed movies that have an original row.
-- uses: timed_movies
SELECT *
FROM timed_movies
QUALIFY bool_or(isOriginalTitle = 1) OVER (PARTITION BY titleId)
    AND isOriginalTitle <> 1 AND title <> originalTitle
