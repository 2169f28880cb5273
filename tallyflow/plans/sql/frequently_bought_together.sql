-- uses: transactions
-- Product pairs in at least one of 20,000 daily baskets, with confidence and lift.
, items AS (
  SELECT DISTINCT customerId, CAST(timezone('UTC', transactionDate) AS DATE) AS day, productId
  FROM current_tx WHERE customerId IS NOT NULL AND productId IS NOT NULL AND transactionDate IS NOT NULL
),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customerId, day FROM items)),
sold AS (SELECT productId, count(*) AS k FROM items GROUP BY productId),
pairs AS (
  SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customerId = b.customerId AND a.day = b.day AND a.productId < b.productId
  GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / a.k AS confidence_ab, baskets / b.k AS confidence_ba,
       baskets::DOUBLE * n / (a.k * b.k) AS lift
FROM pairs JOIN sold a ON a.productId = product_a JOIN sold b ON b.productId = product_b, total
WHERE 20000 * baskets >= n
