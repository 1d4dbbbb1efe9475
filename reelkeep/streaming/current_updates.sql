-- Each title's last valid update.
-- uses: valid_updates
SELECT tconst, averageRating, numVotes, published_at, update_id
FROM valid_updates
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY published_at DESC, update_id DESC) = 1
