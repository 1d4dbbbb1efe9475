-- The newer catalog, each row with the load that last changed its title.
-- uses: delivered_catalog, store_differences
SELECT *, if(titleId IN (SELECT titleId FROM store_differences), 2, 1) AS load_no
FROM delivered_catalog
