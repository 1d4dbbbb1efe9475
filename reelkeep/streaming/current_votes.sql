-- Each voter's latest vote on each title.
-- uses: distinct_votes
SELECT voter_id, tconst, rating, ts, event_id
FROM distinct_votes
WHERE voter_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voter_id, tconst ORDER BY ts DESC, event_id DESC) = 1
