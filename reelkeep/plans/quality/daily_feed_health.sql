-- Per day of receipt, how many votes came and what was amiss with them.
SELECT CAST(received_at AS DATE) AS received_on,
       count(DISTINCT event_id) AS votes,
       count(*) - count(DISTINCT event_id) AS redeliveries,
       count(DISTINCT event_id)
           FILTER (tconst IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 10) AS unusable,
       count(DISTINCT event_id) FILTER (ts IS NULL) AS untimed,
       count(DISTINCT event_id) FILTER (ts > received_at) AS ahead,
       count(DISTINCT event_id) FILTER (received_at > ts + INTERVAL 24 HOUR) AS overdue,
       max(epoch_us(received_at) - epoch_us(ts)) // 1000000 AS longest_delay_seconds
FROM rating_votes
GROUP BY received_on
