-- The sizes of both tables and their join, and the rows that the join loses.
-- uses: joined_catalog
SELECT (SELECT count(*) FROM title_akas) AS akas_rows,
       (SELECT count(*) FROM title_basics) AS basics_rows,
       (SELECT count(*) FROM joined_catalog) AS catalog_rows,
       (SELECT count(*) FROM title_akas ANTI JOIN title_basics ON titleId = tconst)
           AS unmatched_akas_rows,
       (SELECT count(*) FROM title_basics ANTI JOIN title_akas ON titleId = tconst)
           AS unmatched_basics_rows
