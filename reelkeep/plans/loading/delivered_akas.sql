-- The delivered names as typed rows.
-- uses: delivered_fields
SELECT texts[1] AS titleId, integers[2] AS ordering, texts[3] AS title, texts[4] AS region,
       texts[5] AS language, texts[6] AS types, texts[7] AS attributes,
       integers[8] AS isOriginalTitle
FROM delivered_fields
WHERE source = 'akas'
