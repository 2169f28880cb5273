-- Per topic and UTC hour: messages, bytes, partitions, busiest partition and its load over the mean.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_archive),
per AS (
  SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, "partition",
         count(*) AS n, sum(coalesce(octet_length(value), 0)) AS b
  FROM m GROUP BY 1, 2, 3
)
SELECT topic, hour, sum(n) AS messages, sum(b) AS value_bytes, count(*) AS partitions,
       arg_max("partition", (n, "partition")) AS busiest_partition, max(n) AS busiest_messages,
       max(n) * count(*) / sum(n) AS skew
FROM per GROUP BY 1, 2
