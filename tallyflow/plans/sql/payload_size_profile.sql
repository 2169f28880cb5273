-- Payload sizes per topic, with the nearest-rank 99th percentile of non-null values.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, octet_length(value) AS len FROM topic_archive),
ranked AS (
  SELECT topic, len,
         row_number() OVER (PARTITION BY topic ORDER BY len) AS rn,
         count(*) OVER (PARTITION BY topic) AS n
  FROM m WHERE len IS NOT NULL
)
SELECT s.topic, s.messages, s.tombstones, s.empty_values, s.min_bytes, s.max_bytes, s.avg_bytes, p.p99_bytes
FROM (
  SELECT topic, count(*) AS messages,
         count(*) FILTER (WHERE len IS NULL) AS tombstones,
         count(*) FILTER (WHERE len = 0) AS empty_values,
         min(len) AS min_bytes, max(len) AS max_bytes, avg(len) AS avg_bytes
  FROM m GROUP BY topic
) s
LEFT JOIN (SELECT topic, min(len) AS p99_bytes FROM ranked WHERE rn >= ceil(0.99 * n) GROUP BY topic) p
  ON s.topic = p.topic
