-- The name to show for each title in each locale.
-- uses: distinct_titles
WITH wanted AS (
    SELECT tconst, primaryTitle, unnest(['en-US', 'de-DE', 'fr-CA', 'ja-JP']) AS locale
    FROM distinct_titles
), chosen AS (
    SELECT tconst, locale, title,
           CASE WHEN region = locale[4:] AND language = locale[:2] THEN 1
                WHEN region = locale[4:] AND language IS NULL THEN 2
                WHEN region = 'XWW' THEN 3 END AS fit
    FROM wanted JOIN title_akas ON titleId = tconst
    WHERE trim(title, ' ') <> '' AND fit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tconst, locale ORDER BY fit, ordering NULLS LAST, title) = 1
)
SELECT tconst, locale, coalesce(title, primaryTitle) AS display_title,
       coalesce(['locale', 'region', 'worldwide'][fit], 'primary') AS name_source
FROM wanted LEFT JOIN chosen USING (tconst, locale)
