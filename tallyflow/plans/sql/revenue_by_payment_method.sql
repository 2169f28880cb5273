-- uses: transactions
-- Transactions, revenue and average amount per normalised payment method and currency.
SELECT lower(trim(paymentMethod, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS payment_method, currency, count(*) AS transactions,
       sum(totalAmount) AS revenue, sum(totalAmount) / count(*) AS avg_amount
FROM current_tx GROUP BY 1, 2
