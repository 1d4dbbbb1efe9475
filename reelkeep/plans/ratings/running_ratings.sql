-- Each timed vote with its title's rating just after it.
-- uses: distinct_votes
SELECT event_id, tconst, ts, row_number() OVER by_time AS vote_no,
       avg(rating) OVER (by_time ROWS UNBOUNDED PRECEDING) AS running_avg,
       avg(rating) OVER (by_time ROWS 99 PRECEDING) AS recent_avg
FROM distinct_votes
WHERE ts IS NOT NULL
WINDOW by_time AS (PARTITION BY tconst ORDER BY ts, event_id)
