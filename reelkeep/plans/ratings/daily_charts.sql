-- The chart of the 100 best-rated movies for each day on which a movie received a vote.
-- uses: distinct_titles, distinct_votes
WITH movie_votes AS (
    SELECT tconst, rating, CAST(received_at AS DATE) AS received_on
    FROM distinct_votes JOIN distinct_titles USING (tconst)
    WHERE titleType = 'movie'
), dates AS (
    SELECT DISTINCT received_on AS chart_date, dense_rank() OVER (ORDER BY received_on) AS chart_no
    FROM movie_votes
), standings AS (
    SELECT chart_date, chart_no, tconst, count(*) AS votes, sum(rating) / count(*) AS avg_rating
    FROM dates JOIN movie_votes ON received_on <= chart_date
    GROUP BY chart_date, chart_no, tconst
    HAVING votes >= 10
), charts AS (
    SELECT *, CAST(row_number() OVER chart AS INTEGER) AS row_rank
    FROM standings
    WINDOW chart AS (PARTITION BY chart_no ORDER BY avg_rating DESC, tconst)
    QUALIFY row_rank <= 100
)
SELECT c.chart_date, c.row_rank, c.tconst, c.votes, c.avg_rating, p.row_rank AS previous_rank,
       count(*) OVER (PARTITION BY c.tconst ORDER BY c.chart_no) AS days_listed
FROM charts c LEFT JOIN charts p ON p.tconst = c.tconst AND p.chart_no = c.chart_no - 1
