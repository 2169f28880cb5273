-- Messages and payload bytes per topic and UTC minute, with the busiest partition's share.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_archive),
per AS (
  SELECT topic, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute, "partition",
         count(*) AS n, sum(coalesce(octet_length(value), 0)) AS b
  FROM m GROUP BY 1, 2, 3
)
SELECT topic, minute, sum(n) AS messages, sum(b) AS value_bytes, max(n) / sum(n) AS max_partition_share
FROM per GROUP BY 1, 2
