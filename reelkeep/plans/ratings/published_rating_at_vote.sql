-- Each vote with the last update published at or before it.
-- uses: distinct_votes, valid_updates
WITH standing AS (
    SELECT *
    FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY tconst, published_at ORDER BY update_id DESC) = 1
), matched AS (
    SELECT event_id, update_id, averageRating, numVotes
    FROM (SELECT * FROM distinct_votes WHERE ts IS NOT NULL) v
    ASOF JOIN standing u ON v.tconst = u.tconst AND v.ts >= u.published_at
)
SELECT event_id, tconst, rating, update_id, averageRating, numVotes
FROM distinct_votes LEFT JOIN matched USING (event_id)
