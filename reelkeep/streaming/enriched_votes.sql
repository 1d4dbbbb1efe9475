-- The valid messages on published titles, with the titles' facts.
-- uses: message_statuses, published_titles
SELECT * EXCLUDE (status) FROM message_statuses JOIN published_titles USING (tconst)
