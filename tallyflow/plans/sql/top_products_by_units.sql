-- uses: transactions
-- The ten products with the most units sold.
SELECT CAST(row_number() OVER (ORDER BY units DESC, productId) AS INTEGER) AS rank, productId, units, transactions
FROM (SELECT productId, sum(productQuantity) AS units, count(*) AS transactions
      FROM current_tx WHERE productId IS NOT NULL GROUP BY 1) p
ORDER BY units DESC, productId LIMIT 10
