-- The catalog rows of each title's first name.
-- uses: joined_catalog
SELECT * FROM joined_catalog WHERE ordering = 1
