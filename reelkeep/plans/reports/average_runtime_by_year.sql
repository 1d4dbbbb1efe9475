-- Whole minutes of average movie runtime per year.
-- uses: timed_movies
SELECT CAST(sum(runtimeMinutes) // count(*) AS BIGINT) AS avgRunTime, startYear
FROM timed_movies
WHERE ordering = 1
GROUP BY startYear
