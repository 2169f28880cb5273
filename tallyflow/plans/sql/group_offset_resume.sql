-- uses: raw lines
-- Lines from group txn-typed's last committed offset per partition, or the earliest when unusable.
, latest AS (
  SELECT "partition", committed_offset
  FROM (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'txn-typed' AND topic = 'transaction') c
  QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY commit_ts DESC, committed_offset DESC) = 1
), bounds AS (SELECT "partition", min("offset") AS lo FROM lines GROUP BY 1),
starts AS (
  SELECT b."partition",
         CASE WHEN l.committed_offset IS NULL OR l.committed_offset < b.lo THEN b.lo ELSE l.committed_offset END AS start_offset
  FROM bounds b LEFT JOIN latest l ON b."partition" = l."partition"
)
SELECT l."partition", l."offset", l.line
FROM lines l JOIN starts s ON l."partition" = s."partition" AND l."offset" >= s.start_offset
