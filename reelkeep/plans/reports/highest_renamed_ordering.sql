-- The highest ordering among each movie's differing names.
-- uses: renamed_names
SELECT titleId, max(ordering) AS ordering FROM renamed_names GROUP BY titleId
