-- uses: transactions
-- Per UTC day: customers making their first purchase and customers returning.
, days AS (
  SELECT DISTINCT customerId, CAST(timezone('UTC', transactionDate) AS DATE) AS tx_date
  FROM current_tx WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
), firsts AS (SELECT customerId, min(tx_date) AS first_day FROM days GROUP BY 1)
SELECT d.tx_date, count(*) FILTER (WHERE d.tx_date = f.first_day) AS new_customers,
       count(*) FILTER (WHERE d.tx_date > f.first_day) AS returning_customers
FROM days d JOIN firsts f USING (customerId) GROUP BY 1
