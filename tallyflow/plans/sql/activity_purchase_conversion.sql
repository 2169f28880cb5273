-- uses: transactions
-- Per product: viewers, viewers who bought it at or after their first view, and the ratio.
, amsg AS (SELECT DISTINCT "partition", "offset", value FROM topic_archive WHERE topic = 'activity'),
aobj AS (
  SELECT ltrim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS obj FROM amsg
),
views AS (
  SELECT json_extract_string(obj, '$.customerId') AS customerId, json_extract_string(obj, '$.productId') AS productId,
         CASE WHEN json_type(obj, '$.at') IN ('UBIGINT', 'BIGINT')
              THEN timezone('UTC', make_timestamp(CAST(json_extract(obj, '$.at') AS BIGINT) * 1000)) END AS event_time
  FROM aobj
  WHERE obj IS NOT NULL AND json_valid(obj) AND json_type(obj) = 'OBJECT'
    AND json_extract_string(obj, '$.event') = 'view'
),
firsts AS (
  SELECT productId, customerId, min(event_time) AS first_view FROM views
  WHERE customerId IS NOT NULL AND productId IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT f.productId, count(*) AS viewers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM current_tx c WHERE c.productId = f.productId
                                      AND c.customerId = f.customerId AND c.transactionDate >= f.first_view)) AS buyers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM current_tx c WHERE c.productId = f.productId
                                      AND c.customerId = f.customerId AND c.transactionDate >= f.first_view)) / count(*) AS conversion
FROM firsts f GROUP BY 1
