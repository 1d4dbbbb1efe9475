-- The narrowest type that fits all values of each delivered column.
-- uses: delivered_fields
WITH headers AS (
    SELECT source, string_split(arg_min(line, file_name), chr(9)) AS header
    FROM (SELECT 'akas' AS source, * FROM akas_lines UNION ALL SELECT 'basics', * FROM basics_lines)
    WHERE line_no = 1
    GROUP BY source
), named AS (
    SELECT source, CAST(generate_subscripts(header, 1) AS INTEGER) AS column_no,
           unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT named.*, texts[column_no] AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN cell END AS digits
    FROM named LEFT JOIN delivered_fields USING (source)
)
SELECT source, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(TRY_CAST(digits AS INTEGER)) = count(cell) THEN 'int'
            WHEN count(TRY_CAST(digits AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS non_null
FROM cells
GROUP BY source, column_no, column_name
