-- uses: transactions
-- Revenue per day as known 24 hours after its end, beside the current one.
, versions AS (
  SELECT transactionId, transactionDate, currency, totalAmount, 1 AS o, "timestamp" AS t, "partition" AS p, "offset" AS n
  FROM decoded WHERE transactionId IS NOT NULL
  UNION ALL
  SELECT transactionId, transactionDate, currency, totalAmount, 0, landed_at, src_partition, src_offset
  FROM txn_history WHERE transactionId IS NOT NULL
),
days AS (
  SELECT DISTINCT transactionId, CAST(timezone('UTC', transactionDate) AS DATE) AS day
  FROM versions WHERE transactionDate IS NOT NULL
),
at_close AS (
  SELECT d.day, v.* FROM days d JOIN versions v USING (transactionId)
  WHERE v.t <= timezone('UTC', CAST(d.day AS TIMESTAMP) + INTERVAL 48 HOURS)
  QUALIFY row_number() OVER (PARTITION BY transactionId, d.day ORDER BY o DESC, t DESC, p DESC, n DESC) = 1
),
booked AS (
  SELECT day AS tx_date, currency, 1 AS r, totalAmount AS reported, 0 AS f, 0.0::DOUBLE AS final
  FROM at_close WHERE CAST(timezone('UTC', transactionDate) AS DATE) = day
  UNION ALL
  SELECT CAST(timezone('UTC', transactionDate) AS DATE), currency, 0, 0.0, 1, totalAmount
  FROM current_tx WHERE transactionDate IS NOT NULL
)
SELECT tx_date, currency, sum(r)::BIGINT AS reported_transactions, sum(reported) AS reported_revenue,
       sum(f)::BIGINT AS final_transactions, sum(final) AS final_revenue
FROM booked GROUP BY ALL
