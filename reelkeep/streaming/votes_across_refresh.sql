-- The valid messages with the facts of the catalog that was published when each came in.
-- uses: message_statuses, published_titles, delivered_catalog
WITH newer_titles AS (
    SELECT DISTINCT ON (titleId) titleId AS tconst, titleType, primaryTitle, originalTitle,
           isAdult, startYear, endYear, runtimeMinutes, genres
    FROM delivered_catalog
    ORDER BY ALL DESC NULLS LAST
), titles AS (
    SELECT true AS is_early, * FROM published_titles UNION ALL SELECT false, * FROM newer_titles
), votes AS (
    SELECT s.*, received_at < TIMESTAMP '2024-04-02' AS is_early
    FROM message_statuses s JOIN rating_messages USING (msg_id)
)
SELECT * EXCLUDE (status, is_early) FROM votes JOIN titles USING (tconst, is_early)
