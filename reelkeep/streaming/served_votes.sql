-- Each of the feed's votes on a published title, once.
-- uses: enriched_votes
SELECT DISTINCT event_id, tconst, rating, ts, titleType, primaryTitle FROM enriched_votes
