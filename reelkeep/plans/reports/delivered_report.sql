-- The ranked report on the raw delivery, in which one id may come with several runtimes.
-- uses: delivered_renamings
WITH picks AS (
    SELECT *
    FROM delivered_renamings
    QUALIFY row_number() OVER (
        PARTITION BY titleId
        ORDER BY ordering DESC, runtimeMinutes DESC, title, region NULLS LAST, language NULLS LAST
    ) = 1
)
SELECT CAST(row_number() OVER (ORDER BY runtimeMinutes DESC, titleId) AS INTEGER) AS row_rank,
       titleId, runtimeMinutes, title, region, language
FROM picks
QUALIFY row_rank <= 100
