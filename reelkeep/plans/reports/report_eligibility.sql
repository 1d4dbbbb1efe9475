-- Each movie's counts of names, and the first reason that bars it from the report.
-- uses: distinct_titles
SELECT tconst,
       count(*) FILTER (isOriginalTitle = 1) AS original_rows,
       count(*) FILTER (isOriginalTitle <> 1) AS regional_rows,
       count(ordering) FILTER (isOriginalTitle <> 1 AND title <> originalTitle) AS renamed_rows,
       max(ordering) FILTER (isOriginalTitle <> 1 AND title <> originalTitle) AS max_ordering,
       CASE WHEN runtimeMinutes IS NULL THEN 'no_runtime'
            WHEN count(titleId) = 0 THEN 'no_names'
            WHEN original_rows = 0 THEN 'no_original'
            WHEN renamed_rows = 0 THEN 'not_renamed'
            ELSE 'eligible' END AS status
FROM distinct_titles LEFT JOIN title_akas ON titleId = tconst
WHERE titleType = 'movie'
GROUP BY tconst, runtimeMinutes
