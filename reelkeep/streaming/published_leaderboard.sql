-- The 100 published movies with the highest current figure.
-- uses: current_updates, published_titles
SELECT CAST(row_number() OVER (ORDER BY averageRating DESC, tconst) AS INTEGER) AS row_rank,
       tconst, primaryTitle, startYear, averageRating, numVotes
FROM current_updates JOIN published_titles USING (tconst)
WHERE titleType = 'movie'
QUALIFY row_rank <= 100
