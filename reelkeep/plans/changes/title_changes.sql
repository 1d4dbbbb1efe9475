-- The titles that were added, removed or edited.
-- uses: distinct_titles, delivered_titles
WITH compared AS (
    SELECT coalesce(o.tconst, n.tconst) AS tconst,
           CASE WHEN o.tconst IS NULL THEN 'added'
                WHEN n.tconst IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(o.titleType IS DISTINCT FROM n.titleType, 'titleType', NULL),
               if(o.primaryTitle IS DISTINCT FROM n.primaryTitle, 'primaryTitle', NULL),
               if(o.originalTitle IS DISTINCT FROM n.originalTitle, 'originalTitle', NULL),
               if(o.isAdult IS DISTINCT FROM n.isAdult, 'isAdult', NULL),
               if(o.startYear IS DISTINCT FROM n.startYear, 'startYear', NULL),
               if(o.endYear IS DISTINCT FROM n.endYear, 'endYear', NULL),
               if(o.runtimeMinutes IS DISTINCT FROM n.runtimeMinutes, 'runtimeMinutes', NULL),
               if(o.genres IS DISTINCT FROM n.genres, 'genres', NULL)) AS edited
    FROM distinct_titles o FULL JOIN delivered_titles n ON o.tconst = n.tconst
)
SELECT tconst, change_type, if(change_type = 'changed', edited, NULL) AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR edited <> ''
