-- The names that only one of the two deliveries holds.
-- uses: delivered_akas
WITH older AS (
    SELECT titleId, title, region, language FROM title_akas WHERE titleId IS NOT NULL
), newer AS (
    SELECT titleId, title, region, language FROM delivered_akas WHERE titleId IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
