-- Each title's vote count, sum, mean and latest time.
-- uses: distinct_votes
SELECT tconst, count(*) AS votes, CAST(sum(rating) AS BIGINT) AS rating_sum,
       avg(rating) AS avg_rating, max(ts) AS last_ts
FROM distinct_votes
GROUP BY tconst
