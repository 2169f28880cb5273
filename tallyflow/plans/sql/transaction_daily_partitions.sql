-- uses: transactions
-- Rows and amount per UTC transaction date of the decoded records (null date included).
SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS tx_date, count(*) AS transactions, sum(totalAmount) AS total_amount
FROM decoded GROUP BY 1
