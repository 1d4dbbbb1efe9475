-- The title ids in use that no title has, with the one that was probably meant.
WITH used AS (
    SELECT 'names' AS source, titleId AS title_id FROM title_akas
    UNION ALL SELECT 'votes', tconst FROM rating_votes
    UNION ALL SELECT 'updates', tconst FROM rating_updates
), unambiguous AS (
    SELECT trim(lower(tconst), ' ') AS tidy_id, min(tconst) AS suggested_id
    FROM title_basics
    GROUP BY tidy_id
    HAVING count(DISTINCT tconst) = 1
)
SELECT source, title_id, count(*) AS row_count, suggested_id
FROM used LEFT JOIN unambiguous ON trim(lower(title_id), ' ') = tidy_id
WHERE title_id IS NOT NULL AND title_id NOT IN (SELECT tconst FROM title_basics)
GROUP BY source, title_id, suggested_id
