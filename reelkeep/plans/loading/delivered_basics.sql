-- The delivered titles as typed rows.
-- uses: parsed_basics
SELECT * EXCLUDE (line_id) FROM parsed_basics
