-- All renamed movies, numbered by runtime.
-- uses: last_renamed_names
SELECT row_number() OVER (ORDER BY runtimeMinutes DESC, titleId) AS row_rank, *
FROM last_renamed_names
