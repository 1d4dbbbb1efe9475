-- The control totals of each store at each stage of a refresh that stops and is retried.
-- uses: joined_catalog, delivered_catalog
SELECT stage, store, count(titleId) AS row_count, count(DISTINCT titleId) AS title_count,
       CAST(coalesce(sum(runtimeMinutes), 0) AS BIGINT) AS runtime_sum
FROM (VALUES ('before', 'lake', 'older'), ('before', 'database', 'older'),
             ('stopped', 'lake', 'newer'), ('stopped', 'database', 'older'),
             ('retried', 'lake', 'newer'), ('retried', 'database', 'newer')
     ) stages(stage, store, delivery)
LEFT JOIN (SELECT 'older' AS delivery, * FROM joined_catalog
           UNION ALL SELECT 'newer', * FROM delivered_catalog) USING (delivery)
GROUP BY stage, store
