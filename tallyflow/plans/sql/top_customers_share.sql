-- uses: transactions
-- The twenty customers with the most purchases and their share of all purchases.
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, customerId) AS INTEGER) AS rank, customerId, transactions,
       transactions / (SELECT count(*) FROM current_tx) AS share
FROM (SELECT customerId, count(*) AS transactions FROM current_tx WHERE customerId IS NOT NULL GROUP BY 1) c
ORDER BY transactions DESC, customerId LIMIT 20
