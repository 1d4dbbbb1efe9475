-- One row per title id and issue.
WITH named AS (
    SELECT titleId, count(*) AS name_rows, count(ordering) AS numbered,
           count(DISTINCT ordering) AS numbers, count(*) FILTER (ordering = 1) AS firsts,
           count(*) FILTER (isOriginalTitle = 1) AS originals
    FROM title_akas
    WHERE titleId IS NOT NULL
    GROUP BY titleId
), known AS (
    SELECT tconst AS titleId, count(*) AS title_rows FROM title_basics GROUP BY tconst
), checked AS (
    SELECT titleId,
           unnest([if(name_rows IS NULL, 'no_names', NULL),
                   if(title_rows IS NULL, 'unknown_title', NULL),
                   if(title_rows > 1, 'repeated_title', NULL),
                   if(numbered > numbers, 'repeated_ordering', NULL),
                   if(name_rows > numbered, 'null_ordering', NULL),
                   if(firsts = 0, 'no_first_listing', NULL),
                   if(originals = 0, 'no_original', NULL),
                   if(originals > 1, 'several_originals', NULL)]) AS issue,
           coalesce(title_rows, 0) AS basics_rows, coalesce(name_rows, 0) AS akas_rows
    FROM named FULL JOIN known USING (titleId)
)
SELECT * FROM checked WHERE issue IS NOT NULL
