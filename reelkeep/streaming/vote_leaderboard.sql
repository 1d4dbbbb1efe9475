-- The 100 movies with the highest mean in the feed.
-- uses: served_votes
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, tconst) AS INTEGER) AS row_rank, *
FROM (
    SELECT tconst, primaryTitle, count(*) AS votes, sum(rating) / count(*) AS avg_rating
    FROM served_votes
    WHERE titleType = 'movie'
    GROUP BY tconst, primaryTitle
)
QUALIFY row_rank <= 100
