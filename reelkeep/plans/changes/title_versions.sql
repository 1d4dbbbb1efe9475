-- The versions of all titles after two deliveries.
-- uses: delivered_titles
SELECT *, DATE '2024-03-31' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM (FROM title_basics INTERSECT FROM delivered_titles)
UNION ALL
SELECT *, DATE '2024-03-31', DATE '2024-04-01' FROM (FROM title_basics EXCEPT FROM delivered_titles)
UNION ALL
SELECT *, DATE '2024-04-01', NULL FROM (FROM delivered_titles EXCEPT FROM title_basics)
