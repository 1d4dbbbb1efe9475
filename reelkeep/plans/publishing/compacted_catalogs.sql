-- The distinct rows of both catalogs, with their numbers of copies.
-- uses: appended_catalogs
SELECT *, count(*) AS copies FROM appended_catalogs GROUP BY ALL
