-- uses: transactions
-- Current records as they stood at 2026-03-15 00:00 UTC: only candidates known by then.
SELECT transactionId, productId, name, productCategory, productPrice, productQuantity, productBrand,
       currency, customerId, transactionDate, paymentMethod, totalAmount, origin, src_partition, src_offset
FROM (
  SELECT *, 1 AS o, "timestamp" AS t, 'topic' AS origin, "partition" AS src_partition, "offset" AS src_offset
  FROM decoded WHERE transactionId IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  UNION ALL BY NAME
  SELECT transactionId, productId, name, productCategory, productPrice, productQuantity, productBrand,
         currency, customerId, transactionDate, paymentMethod, totalAmount,
         0 AS o, landed_at AS t, 'history' AS origin, src_partition, src_offset
  FROM txn_history WHERE transactionId IS NOT NULL AND landed_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
) c
QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY o DESC, t DESC, src_partition DESC, src_offset DESC) = 1
