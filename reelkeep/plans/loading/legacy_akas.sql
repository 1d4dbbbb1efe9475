-- The delivered names with an integer `types` and without a missing-value marker.
-- uses: delivered_fields
SELECT nullif(fields[1], '') AS titleId, integers[2] AS ordering, nullif(fields[3], '') AS title,
       nullif(fields[4], '') AS region, nullif(fields[5], '') AS language, integers[6] AS types,
       nullif(fields[7], '') AS attributes, integers[8] AS isOriginalTitle
FROM delivered_fields
WHERE source = 'akas'
