-- The ten most-voted titles of each 24-hour window, one window every six hours.
-- uses: distinct_votes
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM distinct_votes
    WHERE ts IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tconst) AS INTEGER)
           AS row_rank,
       tconst, count(*) AS votes, avg(rating) AS avg_rating
FROM windowed
GROUP BY window_start, tconst
QUALIFY row_rank <= 10
