-- uses: transactions
-- Typed records of every retained offset of each partition (the default ranges).
SELECT "partition", "offset", transactionId, productId, name, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
FROM decoded
