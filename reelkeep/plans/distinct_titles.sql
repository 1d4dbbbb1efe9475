-- Each title once, with its distinct, trimmed, non-empty genres and its decade.
SELECT *,
       list_sort(list_distinct(list_filter(
           list_transform(string_split(coalesce(genres, ''), ','), lambda g: trim(g, ' ')),
           lambda g: g <> ''))) AS genre_list,
       TRY_CAST(floor(startYear / 10.0) * 10 AS INTEGER) AS decade
FROM (SELECT DISTINCT * FROM title_basics)
