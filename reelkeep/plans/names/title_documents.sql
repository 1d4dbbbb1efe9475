-- Each title with its genres and distinct names as sorted lists.
-- uses: distinct_titles
SELECT tconst, titleType, primaryTitle, startYear, runtimeMinutes, genre_list AS genres,
       coalesce(listed, []) AS names
FROM distinct_titles
LEFT JOIN (
    SELECT titleId,
           list({'ordering': ordering, 'title': title, 'region': region, 'language': language}
                ORDER BY ordering NULLS FIRST, title NULLS FIRST, region NULLS FIRST,
                         language NULLS FIRST) AS listed
    FROM (SELECT DISTINCT titleId, ordering, title, region, language FROM title_akas)
    GROUP BY titleId
) ON titleId = tconst
