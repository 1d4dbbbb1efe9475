-- The names in lower case by Unicode's full mapping. DuckDB maps letter by letter, so the dotted
-- capital I and the sigma at the end of a word are dealt with first.
SELECT *,
       lower(regexp_replace(
           replace(title, 'İ', 'i' || chr(775)),
           '([\p{Lu}\p{Ll}][\pM''’.:]*)Σ([\pM''’.:]*(?:[^\p{Lu}\p{Ll}\pM''’.:]|$))', '\1ς\2', 'g'
       )) AS lowered
FROM title_akas
WHERE titleId IS NOT NULL AND title IS NOT NULL
