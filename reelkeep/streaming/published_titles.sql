-- Each title that has a name, and so is in the catalog, once.
SELECT DISTINCT * FROM title_basics SEMI JOIN title_akas ON titleId = tconst
