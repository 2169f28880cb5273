-- uses: transactions
-- Transactions charged more than 1% away from the list price valid at that time.
, versions AS (SELECT DISTINCT * FROM product_catalog),
matches AS (
  SELECT c.transactionId, c.productId, c.productPrice, v.list_price
  FROM current_tx c JOIN versions v ON v.product_id = c.productId AND v.valid_from <= c.transactionDate
  QUALIFY row_number() OVER (PARTITION BY c.transactionId ORDER BY v.valid_from DESC, v.version DESC) = 1
)
SELECT transactionId, productId, productPrice, list_price, productPrice / list_price AS ratio
FROM matches
WHERE list_price IS NOT NULL AND list_price > 0
  AND (productPrice / list_price < 0.99 OR productPrice / list_price > 1.01)
