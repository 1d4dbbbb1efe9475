-- Each renamed movie's differing name with the highest ordering.
-- uses: renamed_names
SELECT titleId, runtimeMinutes, ordering, title, region, language
FROM renamed_names
WHERE ordering IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY titleId ORDER BY ordering DESC, title, region NULLS LAST, language NULLS LAST) = 1
