-- The 100 longest renamed movies of each region.
-- uses: renamed_names
SELECT region,
       CAST(row_number() OVER (PARTITION BY region ORDER BY runtimeMinutes DESC, titleId)
            AS INTEGER) AS row_rank,
       titleId, runtimeMinutes, title, language
FROM (
    SELECT *
    FROM renamed_names
    WHERE ordering IS NOT NULL AND region IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY titleId, region ORDER BY ordering DESC, title, language NULLS LAST) = 1
)
QUALIFY row_rank <= 100
