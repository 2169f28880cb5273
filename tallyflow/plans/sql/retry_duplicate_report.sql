-- uses: transactions
-- Transactions delivered more than once: deliveries, distinct versions, first and last message time.
SELECT transactionId, count(*) AS deliveries,
       count(DISTINCT (productId, name, productCategory, productPrice, productQuantity, productBrand, currency,
                       customerId, transactionDate, paymentMethod, totalAmount)) AS versions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM decoded WHERE transactionId IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
