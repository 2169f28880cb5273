-- Commits that moved a consumer group's position backwards in a partition.
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset
FROM (
  SELECT *, lag(committed_offset) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY commit_ts, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM offset_commits) c
) t
WHERE committed_offset < previous_offset
