-- The series that started, ran and ended in each calendar year.
-- uses: distinct_titles
SELECT CAST(y AS INTEGER) AS calendar_year, count(*) FILTER (startYear = y) AS started,
       count(tconst) AS running, count(*) FILTER (endYear = y) AS ended
FROM range(1900, 2025) calendar(y)
LEFT JOIN (SELECT * FROM distinct_titles WHERE titleType IN ('tvSeries', 'tvMiniSeries'))
    ON y BETWEEN startYear AND coalesce(endYear, 2024)
GROUP BY y
