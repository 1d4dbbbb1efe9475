-- The 25 movies of each genre with the highest Bayesian mean.
-- uses: distinct_titles, distinct_votes
WITH on_movies AS (
    SELECT * FROM distinct_titles JOIN distinct_votes USING (tconst) WHERE titleType = 'movie'
), weighted AS (
    SELECT unnest(genre_list) AS genre, tconst, primaryTitle, count(*) AS votes,
           (sum(rating) + 25 * (SELECT sum(rating) / count(*) FROM on_movies)) / (count(*) + 25)
               AS weighted_rating
    FROM on_movies
    GROUP BY tconst, primaryTitle, genre_list
)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, tconst) AS INTEGER)
           AS row_rank,
       tconst, primaryTitle, votes, weighted_rating
FROM weighted
QUALIFY row_rank <= 25
