-- Mean, median, previous and five-year mean of movie runtimes per year.
-- uses: distinct_titles
SELECT startYear, movies, minutes / movies AS avg_runtime, median_runtime,
       max(minutes / movies) OVER (by_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
           AS previous_avg,
       sum(minutes) OVER (by_year RANGE 4 PRECEDING) / sum(movies) OVER (by_year RANGE 4 PRECEDING)
           AS moving_avg
FROM (
    SELECT startYear, count(*) AS movies, sum(runtimeMinutes) AS minutes,
           median(CAST(runtimeMinutes AS DOUBLE)) AS median_runtime
    FROM distinct_titles
    WHERE titleType = 'movie' AND startYear IS NOT NULL AND runtimeMinutes IS NOT NULL
    GROUP BY startYear
)
WINDOW by_year AS (ORDER BY CAST(startYear AS BIGINT))
