-- Each valid update of a published title once, with some of the title's facts.
-- uses: valid_updates, published_titles
SELECT u.*, titleType, primaryTitle, startYear
FROM valid_updates u JOIN published_titles t ON u.tconst = t.tconst
