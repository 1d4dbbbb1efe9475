-- The titles more than three spreads outside their type's quartiles.
-- uses: distinct_titles
WITH timed AS (
    SELECT tconst, titleType, runtimeMinutes FROM distinct_titles WHERE runtimeMinutes IS NOT NULL
), quartiles AS (
    SELECT titleType,
           list_sort(list(runtimeMinutes))[(count(*) + 3) // 4] AS q1,
           list_sort(list(runtimeMinutes))[(3 * count(*) + 3) // 4] AS q3
    FROM timed
    GROUP BY titleType
)
SELECT *,
       CASE WHEN runtimeMinutes < q1 - 3 * (CAST(q3 AS BIGINT) - q1) THEN 'low'
            WHEN runtimeMinutes > q3 + 3 * (CAST(q3 AS BIGINT) - q1) THEN 'high' END AS side
FROM timed JOIN quartiles USING (titleType)
WHERE side IS NOT NULL
