-- The past votes, and the feed's other votes with their earliest receipt, each with its date.
-- uses: distinct_votes, message_statuses
SELECT *, CAST(ts AS DATE) AS vote_date
FROM (
    SELECT * FROM distinct_votes
    UNION ALL
    SELECT event_id, tconst, rating, ts, NULL, min(received_at)
    FROM message_statuses
    JOIN rating_messages USING (msg_id)
    ANTI JOIN distinct_votes USING (event_id, tconst, rating, ts)
    WHERE status = 'ok'
    GROUP BY event_id, tconst, rating, ts
)
