-- The catalog rows of movies with a known runtime.
-- uses: joined_catalog
SELECT * FROM joined_catalog WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL
