-- The mean movie runtime per year, which both stores must agree on.
-- uses: joined_catalog
SELECT unnest(['lake', 'database']) AS store, *
FROM (
    SELECT startYear, count(*) AS row_count, avg(runtimeMinutes) AS avgRunTime
    FROM joined_catalog
    WHERE titleType = 'movie' AND ordering = 1 AND runtimeMinutes IS NOT NULL
    GROUP BY startYear
)
