-- The last line of each title in the raw delivery.
-- uses: parsed_basics
SELECT * EXCLUDE (line_id)
FROM parsed_basics
WHERE tconst IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_id DESC) = 1
