-- Each vote with a title id and a rating on the scale, once.
SELECT DISTINCT * FROM rating_votes WHERE tconst IS NOT NULL AND rating BETWEEN 1 AND 10
