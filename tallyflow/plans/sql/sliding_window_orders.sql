-- uses: transactions
-- Purchases and distinct buyers in 15-minute windows sliding every 5 minutes.
, slots AS (
  SELECT customerId, (floor(epoch_us(transactionDate) / 300000000) - k) * 300000000 AS start_us
  FROM latest, range(0, 3) AS r(k) WHERE transactionDate IS NOT NULL
)
SELECT timezone('UTC', make_timestamp(CAST(start_us AS BIGINT))) AS window_start,
       timezone('UTC', make_timestamp(CAST(start_us AS BIGINT) + 900000000)) AS window_end,
       count(*) AS transactions, count(DISTINCT customerId) AS customers
FROM slots GROUP BY 1, 2
