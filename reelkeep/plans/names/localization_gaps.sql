-- The 100 most-voted movies without a name in each region.
-- uses: distinct_titles, distinct_votes
WITH voted AS (
    SELECT tconst, primaryTitle, count(*) AS votes
    FROM distinct_titles JOIN distinct_votes USING (tconst)
    WHERE titleType = 'movie'
    GROUP BY tconst, primaryTitle
), offered AS (
    SELECT *, unnest((SELECT list_distinct(list(DISTINCT region)) FROM title_akas)) AS region
    FROM voted
)
SELECT region,
       CAST(row_number() OVER (PARTITION BY region ORDER BY votes DESC, tconst) AS INTEGER)
           AS row_rank,
       tconst, primaryTitle, votes
FROM offered o ANTI JOIN title_akas a ON a.titleId = o.tconst AND a.region = o.region
QUALIFY row_rank <= 100
