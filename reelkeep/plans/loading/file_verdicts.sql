-- Header, line counts and verdict of each delivered file.
WITH lines AS (
    SELECT 'akas' AS source, *, ['titleId', 'ordering', 'title', 'region', 'language', 'types',
                                 'attributes', 'isOriginalTitle'] AS expected
    FROM akas_lines
    UNION ALL
    SELECT 'basics', *, ['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult',
                         'startYear', 'endYear', 'runtimeMinutes', 'genres']
    FROM basics_lines
), kinds AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN regexp_full_match(line, '[ \t]*') THEN 'blank' ELSE 'data' END AS kind
    FROM lines
)
SELECT source, file_name,
       bool_or(kind = 'header' AND fields = expected) AS header_ok,
       count(*) FILTER (kind = 'data') AS data_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'data' AND len(fields) <> len(expected)) AS misshapen_lines,
       header_ok AND data_lines > 0 AND misshapen_lines * 100 <= data_lines AS accepted
FROM kinds
GROUP BY source, file_name
