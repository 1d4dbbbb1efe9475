-- The faulty data lines, each with the first reason that applies.
-- uses: delivered_fields
SELECT source, line_id, file_name, line_no, line,
       CASE WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN texts[1] IS NULL THEN 'missing_id'
            WHEN list_count(list_select(texts, places)) > list_count(list_select(integers, places))
                THEN 'bad_integer' END AS reason
FROM delivered_fields
JOIN (VALUES ('akas', 8, [2, 8]), ('basics', 9, [5, 6, 7, 8])) shapes(source, width, places)
    USING (source)
WHERE reason IS NOT NULL
