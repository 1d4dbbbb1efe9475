-- The names that several titles bear in one region.
-- uses: lowered_names
SELECT region, regexp_replace(trim(lowered, ' '), ' +', ' ', 'g') AS name,
       count(DISTINCT titleId) AS titles, min(titleId) AS first_id, max(titleId) AS last_id
FROM lowered_names
WHERE region IS NOT NULL AND name <> ''
GROUP BY region, name
HAVING titles > 1
