-- The newer catalog's movies and the older catalog's other titles.
-- uses: joined_catalog, delivered_catalog
SELECT * FROM delivered_catalog WHERE titleType = 'movie'
UNION ALL
SELECT * REPLACE (nullif(titleType, '') AS titleType)
FROM joined_catalog
WHERE titleType IS DISTINCT FROM 'movie'
