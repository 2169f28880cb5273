-- uses: transactions
-- Views of the same product by the same customer within the hour before each purchase.
, amsg AS (SELECT DISTINCT "partition", "offset", value FROM topic_archive WHERE topic = 'activity'),
aobj AS (
  SELECT "partition", "offset", ltrim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS obj FROM amsg
),
views AS (
  SELECT "partition" AS view_partition, "offset" AS view_offset,
         json_extract_string(obj, '$.customerId') AS customerId, json_extract_string(obj, '$.productId') AS productId,
         CASE WHEN json_type(obj, '$.at') IN ('UBIGINT', 'BIGINT')
              THEN timezone('UTC', make_timestamp(CAST(json_extract(obj, '$.at') AS BIGINT) * 1000)) END AS event_time
  FROM aobj
  WHERE obj IS NOT NULL AND json_valid(obj) AND json_type(obj) = 'OBJECT'
    AND json_extract_string(obj, '$.event') = 'view'
)
SELECT l.transactionId, v.view_partition, v.view_offset, l.customerId, l.productId, v.event_time, l.transactionDate
FROM latest l JOIN views v
  ON v.customerId = l.customerId AND v.productId = l.productId
 AND v.event_time >= l.transactionDate - INTERVAL 1 HOUR AND v.event_time <= l.transactionDate
WHERE l.transactionDate IS NOT NULL
