-- The data lines of both sources: their raw fields, as text or null, and as integers or null.
SELECT *,
       string_split(line, chr(9)) AS fields,
       list_transform(fields, lambda f: nullif(nullif(f, ''), '\N')) AS texts,
       list_transform(fields, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+')
                                             THEN TRY_CAST(f AS INTEGER) END) AS integers
FROM (SELECT 'akas' AS source, * FROM akas_lines UNION ALL SELECT 'basics', * FROM basics_lines)
WHERE line_no <> 1 AND NOT regexp_full_match(line, '[ \t]*')
