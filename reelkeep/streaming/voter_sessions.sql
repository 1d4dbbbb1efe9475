-- Each voter's runs of votes without a pause of more than 30 minutes.
-- uses: distinct_votes
WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY voter_id ORDER BY ts) + INTERVAL 30 MINUTES AS pause
    FROM distinct_votes
    WHERE voter_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY voter_id ORDER BY ts) AS session_no
    FROM paused
)
SELECT voter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS votes,
       count(DISTINCT tconst) AS titles, avg(rating) AS avg_rating
FROM numbered
GROUP BY voter_id, session_no
