-- uses: raw lines
-- Lines of each partition from its first message stamped at or after 2026-03-15 00:00 UTC.
, starts AS (
  SELECT "partition", min("offset") AS start_offset FROM lines
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1
)
SELECT l."partition", l."offset", l.line
FROM lines l JOIN starts s ON l."partition" = s."partition" AND l."offset" >= s.start_offset
