-- uses: transactions
-- Cart additions that the customer did not buy within a day.
, amsg AS (SELECT DISTINCT "partition", "offset", value FROM topic_archive WHERE topic = 'activity'),
aobj AS (
  SELECT "partition", "offset", ltrim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS obj FROM amsg
),
carts AS (
  SELECT "partition", "offset",
         json_extract_string(obj, '$.customerId') AS customerId, json_extract_string(obj, '$.productId') AS productId,
         CASE WHEN json_type(obj, '$.at') IN ('UBIGINT', 'BIGINT')
              THEN timezone('UTC', make_timestamp(CAST(json_extract(obj, '$.at') AS BIGINT) * 1000)) END AS event_time
  FROM aobj
  WHERE obj IS NOT NULL AND json_valid(obj) AND json_type(obj) = 'OBJECT'
    AND json_extract_string(obj, '$.event') = 'add_to_cart'
)
SELECT "partition", "offset", customerId, productId, event_time
FROM carts c
WHERE customerId IS NOT NULL AND productId IS NOT NULL
  AND event_time + INTERVAL 24 HOURS <= (SELECT max("timestamp") FROM topic_archive WHERE topic = 'transaction')
  AND NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.customerId = c.customerId AND l.productId = c.productId
      AND l.transactionDate BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS)
