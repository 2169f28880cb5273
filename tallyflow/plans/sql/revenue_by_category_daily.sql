-- uses: transactions
-- Daily units and revenue per normalised category and currency.
SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS tx_date, lower(trim(productCategory, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category, currency,
       count(*) AS transactions, sum(productQuantity) AS units, sum(totalAmount) AS revenue
FROM current_tx WHERE transactionDate IS NOT NULL GROUP BY 1, 2, 3
