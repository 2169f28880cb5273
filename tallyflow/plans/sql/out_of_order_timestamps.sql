-- Messages stamped earlier than some lower offset of the same topic partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_archive),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", prior_max FROM w WHERE "timestamp" < prior_max
