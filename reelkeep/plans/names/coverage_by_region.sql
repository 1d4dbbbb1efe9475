-- Named and renamed titles, coverage and main language of each region.
-- uses: distinct_titles
WITH named AS (
    SELECT *
    FROM title_akas JOIN distinct_titles ON titleId = tconst
    WHERE region IS NOT NULL AND title IS NOT NULL
), languages AS (
    SELECT region, language AS main_language
    FROM named
    WHERE language IS NOT NULL
    GROUP BY region, language
    QUALIFY row_number() OVER (
        PARTITION BY region ORDER BY count(DISTINCT titleId) DESC, language) = 1
)
SELECT region, count(DISTINCT titleId) AS titles,
       count(DISTINCT titleId) FILTER (title <> originalTitle) AS renamed_titles,
       titles / (SELECT count(*) FROM distinct_titles) AS coverage, main_language
FROM named LEFT JOIN languages USING (region)
GROUP BY region, main_language
