-- uses: transactions
-- Landed transactions whose latest topic version changed quantity or total.
, hist AS (
  SELECT transactionId, productQuantity, totalAmount FROM txn_history WHERE transactionId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY landed_at DESC, src_partition DESC, src_offset DESC) = 1
)
SELECT h.transactionId, h.productQuantity AS history_quantity, h.totalAmount AS history_total,
       l.productQuantity AS topic_quantity, l.totalAmount AS topic_total
FROM hist h JOIN latest l ON h.transactionId = l.transactionId
WHERE h.productQuantity IS DISTINCT FROM l.productQuantity OR h.totalAmount IS DISTINCT FROM l.totalAmount
