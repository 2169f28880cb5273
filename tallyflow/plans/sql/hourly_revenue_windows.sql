-- uses: transactions
-- Purchases and revenue per UTC hour of transactionDate and currency, latest versions only.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transactionDate))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', transactionDate))) + INTERVAL 1 HOUR AS window_end,
       currency, count(*) AS transactions, sum(totalAmount) AS revenue
FROM latest WHERE transactionDate IS NOT NULL GROUP BY 1, 2, 3
