-- uses: transactions
-- Purchase number and cumulative spend per customer and currency, in date then id order.
SELECT transactionId, customerId, currency, transactionDate,
       row_number() OVER w AS purchase_no,
       sum(totalAmount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM current_tx WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
WINDOW w AS (PARTITION BY customerId, currency ORDER BY transactionDate, transactionId)
