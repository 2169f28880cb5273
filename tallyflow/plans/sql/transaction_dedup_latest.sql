-- uses: transactions
-- One record per transactionId from its latest delivery, with the number of deliveries.
SELECT transactionId, "partition", "offset", productId, name, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount, deliveries
FROM latest
