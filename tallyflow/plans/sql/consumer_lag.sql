-- Latest committed offset per group and partition against the end of the archived log.
WITH latest AS (
  SELECT group_id, topic, "partition", committed_offset, commit_ts AS last_commit_ts
  FROM (SELECT DISTINCT * FROM offset_commits) c
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY commit_ts DESC, committed_offset DESC) = 1
), bounds AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi
  FROM topic_archive GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.last_commit_ts,
       b.hi + 1 AS end_offset,
       b.hi + 1 - l.committed_offset AS lag,
       CASE WHEN b.lo IS NULL THEN NULL ELSE l.committed_offset < b.lo END AS out_of_range
FROM latest l LEFT JOIN bounds b ON l.topic = b.topic AND l."partition" = b."partition"
