-- Every name paired with every title row of its id.
SELECT a.*, b.* EXCLUDE (tconst) FROM title_akas a JOIN title_basics b ON a.titleId = b.tconst
