-- uses: transactions
-- How transactionDate is encoded, per format, over messages holding a JSON object.
, dates AS (
  SELECT s."partition", s."offset", e.t, json_extract_string(e.v, '$') AS s
  FROM shaped s LEFT JOIN last_entry e
    ON s."partition" = e."partition" AND s."offset" = e."offset" AND e.k = 'transactionDate'
  WHERE s.is_object
)
SELECT CASE
         WHEN t IS NULL OR t = 'NULL' THEN 'missing'
         WHEN t IN ('UBIGINT', 'BIGINT') THEN 'epoch_millis'
         WHEN t = 'VARCHAR' AND regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
           THEN CASE WHEN s LIKE '%Z' THEN 'iso_utc'
                     WHEN regexp_matches(s, 'T.*[+-]\d{2}(:?\d{2})?$') THEN 'iso_offset'
                     ELSE 'iso_no_zone' END
         ELSE 'other' END AS format,
       count(*) AS messages
FROM dates GROUP BY 1
