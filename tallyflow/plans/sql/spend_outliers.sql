-- uses: transactions
-- Purchases above mean + 3 population standard deviations of their customer and currency.
, stats AS (
  SELECT customerId, currency, avg(totalAmount) AS mean_amount, stddev_pop(totalAmount) AS std_amount
  FROM current_tx WHERE customerId IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT c.transactionId, c.customerId, c.currency, c.totalAmount, s.mean_amount, s.std_amount
FROM current_tx c JOIN stats s ON c.customerId = s.customerId AND c.currency = s.currency
WHERE c.totalAmount > s.mean_amount + 3 * s.std_amount
