-- uses: transactions
-- Typed record of every accepted transaction message.
SELECT "partition", "offset", transactionId, productId, name, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
FROM decoded
