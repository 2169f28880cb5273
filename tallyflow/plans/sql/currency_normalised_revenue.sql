-- uses: transactions
-- Daily revenue in the reporting currency at the last rate known by each purchase.
, rates AS (SELECT DISTINCT currency, rate_date, rate FROM exchange_rates)
SELECT CAST(timezone('UTC', c.transactionDate) AS DATE) AS tx_date, count(*) AS transactions,
       coalesce(sum(c.totalAmount * r.rate), 0) AS revenue, count(*) FILTER (WHERE r.rate IS NULL) AS unconverted
FROM (SELECT * FROM current_tx WHERE transactionDate IS NOT NULL) c
ASOF LEFT JOIN rates r ON r.currency = c.currency AND c.transactionDate >= r.rate_date
GROUP BY 1
