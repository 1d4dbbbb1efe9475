-- Each of the publisher's usable updates, once.
SELECT DISTINCT *
FROM rating_updates
WHERE tconst IS NOT NULL AND averageRating BETWEEN 1 AND 10 AND numVotes > 0
