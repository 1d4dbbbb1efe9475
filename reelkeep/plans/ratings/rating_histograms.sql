-- Each title's votes per rating, with mean, median and spread.
-- uses: distinct_votes
SELECT tconst, count(*) AS votes,
       count(*) FILTER (rating = 1) AS r1, count(*) FILTER (rating = 2) AS r2,
       count(*) FILTER (rating = 3) AS r3, count(*) FILTER (rating = 4) AS r4,
       count(*) FILTER (rating = 5) AS r5, count(*) FILTER (rating = 6) AS r6,
       count(*) FILTER (rating = 7) AS r7, count(*) FILTER (rating = 8) AS r8,
       count(*) FILTER (rating = 9) AS r9, count(*) FILTER (rating = 10) AS r10,
       avg(rating) AS avg_rating, median(CAST(rating AS DOUBLE)) AS median_rating,
       stddev_pop(rating) AS stddev_rating
FROM distinct_votes
GROUP BY tconst
