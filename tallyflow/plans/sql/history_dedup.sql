-- One history row per source message.
SELECT DISTINCT ON (src_topic, src_partition, src_offset)
       transactionId, productId, name, productCategory, productPrice, productQuantity, productBrand,
       currency, customerId, transactionDate, paymentMethod, totalAmount,
       src_topic, src_partition, src_offset, landed_at
FROM txn_history
