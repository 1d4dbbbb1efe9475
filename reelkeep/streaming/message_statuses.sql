-- Every message with its status and, if it is a vote, its values.
WITH parsed AS (
    SELECT msg_id, string_split(payload, chr(9)) AS f,
           if(regexp_full_match(f[2], '[+-]?[0-9]+'), TRY_CAST(f[2] AS INTEGER), NULL) AS stars,
           try_strptime(f[3], '%Y-%m-%dT%H:%M:%S') AS cast_at,
           if(regexp_full_match(f[4], '[+-]?[0-9]+'), TRY_CAST(f[4] AS BIGINT), NULL) AS id,
           CASE WHEN len(f) IS DISTINCT FROM 4 THEN 'bad_shape'
                WHEN f[1] IN ('', '\N') THEN 'bad_title'
                WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 10 THEN 'bad_rating'
                WHEN strftime(cast_at, '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM f[3]
                    OR NOT isfinite(cast_at) OR year(cast_at) < 1 THEN 'bad_time'
                WHEN id IS NULL THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM rating_messages
)
SELECT msg_id, status, if(status = 'ok', f[1], NULL) AS tconst,
       if(status = 'ok', stars, NULL) AS rating, if(status = 'ok', cast_at, NULL) AS ts,
       if(status = 'ok', id, NULL) AS event_id
FROM parsed
