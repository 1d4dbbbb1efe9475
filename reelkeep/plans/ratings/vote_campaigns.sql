-- The days on which a title's mean moved by two or more against the 28 days before.
-- uses: distinct_votes
WITH daily AS (
    SELECT tconst, CAST(ts AS DATE) AS vote_date, count(*) AS votes, sum(rating) AS total
    FROM distinct_votes
    GROUP BY tconst, vote_date
), compared AS (
    SELECT d.*, CAST(sum(e.votes) AS BIGINT) AS earlier_votes, sum(e.total) AS earlier_total
    FROM daily d JOIN daily e ON d.tconst = e.tconst AND d.vote_date - e.vote_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT tconst, vote_date, votes, total / votes AS avg_rating, earlier_votes,
       earlier_total / earlier_votes AS earlier_avg,
       if(avg_rating > earlier_avg, 'up', 'down') AS direction
FROM compared
WHERE votes >= 20 AND earlier_votes >= 5
    AND abs(total * earlier_votes - earlier_total * votes) >= 2 * votes * earlier_votes
