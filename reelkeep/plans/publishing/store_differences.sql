-- The titles whose rows differ between the older catalog (lake) and the newer (database).
-- uses: joined_catalog, delivered_catalog
SELECT titleId,
       count(*) FILTER (kind = 'lake') AS lake_rows,
       count(*) FILTER (kind = 'database') AS database_rows,
       count(*) FILTER (kind = 'only lake') AS only_in_lake,
       count(*) FILTER (kind = 'only database') AS only_in_database
FROM (
    SELECT titleId, 'lake' AS kind FROM joined_catalog
    UNION ALL
    SELECT titleId, 'database' FROM delivered_catalog
    UNION ALL
    SELECT titleId, 'only lake' FROM (FROM joined_catalog EXCEPT ALL FROM delivered_catalog)
    UNION ALL
    SELECT titleId, 'only database' FROM (FROM delivered_catalog EXCEPT ALL FROM joined_catalog)
)
GROUP BY titleId
HAVING only_in_lake + only_in_database > 0
