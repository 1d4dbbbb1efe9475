-- One differing name of each of the 100 longest renamed movies.
-- uses: last_renamed_names
SELECT title, region, language
FROM last_renamed_names
ORDER BY runtimeMinutes DESC, titleId
LIMIT 100
