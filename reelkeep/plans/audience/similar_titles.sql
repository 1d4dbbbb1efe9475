-- Each title's ten nearest by the Jaccard index of their fans.
-- uses: distinct_votes
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS size
    FROM (SELECT DISTINCT tconst, voter_id FROM distinct_votes WHERE rating >= 7)
    WHERE voter_id IS NOT NULL
), related AS (
    SELECT a.tconst, b.tconst AS similar_tconst, count(*) AS shared_fans,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.voter_id = b.voter_id AND a.tconst <> b.tconst
    GROUP BY a.tconst, b.tconst, a.size, b.size
    HAVING shared_fans >= 3
)
SELECT tconst,
       CAST(row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, similar_tconst)
            AS INTEGER) AS row_rank,
       similar_tconst, shared_fans, similarity
FROM related
QUALIFY row_rank <= 10
