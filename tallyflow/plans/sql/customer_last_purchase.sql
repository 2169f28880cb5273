-- uses: transactions
-- Each customer's most recent purchase and number of purchases.
SELECT customerId, arg_max(transactionId, (transactionDate, transactionId)) AS transactionId,
       max(transactionDate) AS transactionDate,
       arg_max(productId, (transactionDate, transactionId)) AS productId,
       arg_max(totalAmount, (transactionDate, transactionId)) AS totalAmount,
       count(*) AS purchases
FROM latest WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL GROUP BY 1
