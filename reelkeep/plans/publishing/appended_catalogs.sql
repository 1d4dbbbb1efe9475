-- The rows of both deliveries' catalogs.
-- uses: joined_catalog, delivered_catalog
SELECT * FROM joined_catalog UNION ALL SELECT * FROM delivered_catalog
