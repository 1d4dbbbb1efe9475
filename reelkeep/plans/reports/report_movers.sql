-- The ranks of each movie on the older and the newer delivery's list.
-- uses: ranked_renamed_movies, delivered_renamings
WITH older AS (
    SELECT titleId, row_rank FROM ranked_renamed_movies WHERE row_rank <= 100
), newer AS (
    SELECT titleId, row_number() OVER (ORDER BY max(runtimeMinutes) DESC, titleId) AS row_rank
    FROM delivered_renamings
    GROUP BY titleId
    QUALIFY row_rank <= 100
)
SELECT titleId, CAST(older.row_rank AS INTEGER) AS old_rank,
       CAST(newer.row_rank AS INTEGER) AS new_rank
FROM older FULL JOIN newer USING (titleId)
