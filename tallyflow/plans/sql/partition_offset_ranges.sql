-- Offset range, count, gaps, time range, payload bytes and tombstones per topic partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_archive)
SELECT topic, "partition",
       min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       sum(coalesce(octet_length(value), 0)) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM m GROUP BY 1, 2
