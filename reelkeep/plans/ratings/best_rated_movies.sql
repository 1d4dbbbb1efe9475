-- The 100 movies with the highest mean among those with at least 10 votes.
-- uses: distinct_titles, distinct_votes
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, tconst) AS INTEGER) AS row_rank, *
FROM (
    SELECT tconst, primaryTitle, startYear, count(*) AS votes, sum(rating) / count(*) AS avg_rating
    FROM distinct_titles JOIN distinct_votes USING (tconst)
    WHERE titleType = 'movie'
    GROUP BY tconst, primaryTitle, startYear
    HAVING votes >= 10
)
QUALIFY row_rank <= 100
