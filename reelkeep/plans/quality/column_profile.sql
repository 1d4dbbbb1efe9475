-- Counts and range of every column of both title tables.
WITH cells AS (
    SELECT 'title_akas' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_akas)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'title_basics', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM title_basics)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), sized AS (
    SELECT *,
           CASE WHEN column_name IN ('ordering', 'isOriginalTitle', 'isAdult', 'startYear',
                                     'endYear', 'runtimeMinutes')
                THEN CAST(cell AS INTEGER) ELSE CAST(length(cell) AS INTEGER) END AS size
    FROM cells
), listed AS (
    SELECT 'title_akas' AS table_name, column_name FROM (DESCRIBE title_akas)
    UNION ALL SELECT 'title_basics', column_name FROM (DESCRIBE title_basics)
)
SELECT table_name, column_name, count(sized.column_name) AS row_count,
       count(sized.column_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(size) AS lowest, max(size) AS highest
FROM listed LEFT JOIN sized USING (table_name, column_name)
GROUP BY table_name, column_name
