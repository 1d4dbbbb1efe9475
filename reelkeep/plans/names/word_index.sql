-- Every word of every title's names, with its weight.
-- uses: lowered_names
WITH occurrences AS (
    SELECT DISTINCT titleId, title, unnest(regexp_extract_all(lowered, '[\pL\pM\pN]+')) AS word
    FROM lowered_names
), postings AS (
    SELECT word, titleId, count(*) AS name_count, count(*) OVER (PARTITION BY word) AS title_count
    FROM occurrences
    GROUP BY word, titleId
)
SELECT *,
       name_count * ln(1 + (SELECT count(DISTINCT titleId) FROM postings) / title_count) AS weight
FROM postings
