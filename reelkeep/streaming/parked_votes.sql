-- The votes on titles unknown to the older delivery, and whether the newer one has them.
-- uses: distinct_votes, delivered_titles
SELECT event_id, v.tconst, rating, if(t.tconst IS NULL, 'unknown', 'recovered') AS status,
       titleType, primaryTitle
FROM (SELECT * FROM distinct_votes ANTI JOIN title_basics USING (tconst)) v
LEFT JOIN delivered_titles t ON v.tconst = t.tconst
