-- uses: transactions
-- One typed JSON line per accepted transaction message, with its position.
SELECT "partition", "offset", transactionId, productId, name, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
FROM decoded
