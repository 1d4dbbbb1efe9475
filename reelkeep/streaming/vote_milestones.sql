-- Each title's 10th, 100th, 1,000th vote and so on, in order of arrival.
-- uses: distinct_votes
SELECT tconst, row_number() OVER arrivals AS milestone, event_id, received_at,
       avg(rating) OVER arrivals AS avg_rating
FROM distinct_votes
WINDOW arrivals AS (PARTITION BY tconst ORDER BY received_at, event_id)
QUALIFY regexp_full_match(CAST(milestone AS VARCHAR), '10+')
