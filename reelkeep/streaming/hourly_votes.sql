-- Punctual and overdue votes per hour and title type.
-- uses: distinct_votes, distinct_titles
SELECT date_trunc('hour', ts) AS hour_start, titleType, count(*) FILTER (NOT overdue) AS votes,
       avg(rating) FILTER (NOT overdue) AS avg_rating, count(*) FILTER (overdue) AS overdue_votes
FROM (SELECT *, received_at > ts + INTERVAL 24 HOURS AS overdue FROM distinct_votes)
LEFT JOIN distinct_titles USING (tconst)
WHERE ts IS NOT NULL
GROUP BY hour_start, titleType
