-- uses: transactions
-- Purchases, spend, distinct products and first and last purchase per customer and currency.
SELECT customerId, currency, count(*) AS transactions, sum(totalAmount) AS spend, count(DISTINCT productId) AS products,
       min(transactionDate) AS first_purchase, max(transactionDate) AS last_purchase
FROM current_tx WHERE customerId IS NOT NULL GROUP BY 1, 2
