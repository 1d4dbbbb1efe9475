-- Both catalogs in the lake, and the newer one in the database.
-- uses: appended_catalogs, delivered_catalog
SELECT 'lake' AS store, * FROM appended_catalogs
UNION ALL
SELECT 'database', * FROM delivered_catalog
