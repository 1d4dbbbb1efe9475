-- The names of each title's document, 100 to a page.
-- uses: title_documents
SELECT tconst, page_no, listed[page_no * 100 - 99:page_no * 100] AS names
FROM (
    SELECT tconst, names AS listed, unnest(generate_series(1, (len(names) + 99) // 100)) AS page_no
    FROM title_documents
)
