-- Movie counts and mean runtime at four grains.
-- uses: distinct_titles
WITH films AS (
    SELECT * FROM distinct_titles WHERE titleType = 'movie'
), by_genre AS (
    SELECT *, unnest(if(len(genre_list) = 0, [NULL], genre_list)) AS genre FROM films
)
SELECT grain, genre, decade, count(*) AS movies, avg(runtimeMinutes) AS avg_runtime
FROM (
    SELECT 'genre_decade' AS grain, genre, decade, runtimeMinutes FROM by_genre
    UNION ALL SELECT 'genre', genre, NULL, runtimeMinutes FROM by_genre
    UNION ALL SELECT 'decade', NULL, decade, runtimeMinutes FROM films
    UNION ALL SELECT 'all', NULL, NULL, runtimeMinutes FROM films
)
GROUP BY grain, genre, decade
