-- uses: transactions
-- Union of all runs of the typed job: each accepted message once.
SELECT "partition", "offset", transactionId, productId, name, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
FROM decoded
