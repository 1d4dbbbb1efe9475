-- The delivered titles as typed rows, each with the id of its line.
-- uses: delivered_fields
SELECT line_id, texts[1] AS tconst, texts[2] AS titleType, texts[3] AS primaryTitle,
       texts[4] AS originalTitle, integers[5] AS isAdult, integers[6] AS startYear,
       integers[7] AS endYear, integers[8] AS runtimeMinutes, texts[9] AS genres
FROM delivered_fields
WHERE source = 'basics'
