-- The timed movies' names that are flagged as regional.
-- uses: timed_movies
SELECT * FROM timed_movies WHERE isOriginalTitle <> 1
