-- Shared titles and overlap of every two regions.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS titles
    FROM (SELECT DISTINCT titleId, region FROM title_akas WHERE titleId IS NOT NULL)
)
SELECT a.region AS region_a, b.region AS region_b, a.titles AS titles_a, b.titles AS titles_b,
       count(*) AS shared_titles, count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM listed a JOIN listed b ON a.titleId = b.titleId AND a.region < b.region
GROUP BY a.region, b.region, a.titles, b.titles
