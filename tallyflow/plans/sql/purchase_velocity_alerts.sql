-- uses: transactions
-- Customers with at least 5 purchases in a 10-minute tumbling window.
, w AS (
  SELECT customerId, floor(epoch_us(transactionDate) / 600000000) * 600000000 AS start_us, totalAmount
  FROM latest WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
)
SELECT customerId, timezone('UTC', make_timestamp(CAST(start_us AS BIGINT))) AS window_start,
       timezone('UTC', make_timestamp(CAST(start_us AS BIGINT) + 600000000)) AS window_end,
       count(*) AS purchases, sum(totalAmount) AS spend
FROM w GROUP BY 1, 2, 3 HAVING count(*) >= 5
