-- uses: transactions
-- Count, share and cumulative share of each purchased quantity.
SELECT productQuantity, transactions, transactions / sum(transactions) OVER () AS share,
       sum(transactions) OVER (ORDER BY productQuantity) / sum(transactions) OVER () AS cumulative_share
FROM (SELECT productQuantity, count(*) AS transactions FROM current_tx GROUP BY 1) q
