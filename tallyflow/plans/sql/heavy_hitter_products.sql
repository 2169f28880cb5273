-- uses: transactions
-- Products holding at least 1% of current transactions with a product id, with their counts.
, counts AS (SELECT productId, count(*) AS transactions_estimate FROM current_tx WHERE productId IS NOT NULL GROUP BY 1)
SELECT productId, transactions_estimate FROM counts
WHERE transactions_estimate >= 0.01 * (SELECT count(*) FROM current_tx WHERE productId IS NOT NULL)
