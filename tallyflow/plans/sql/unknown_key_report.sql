-- uses: transactions
-- Top-level keys outside the 12 fields and the number of messages holding each.
, unknown_keys AS (SELECT DISTINCT "partition", "offset", k FROM entries)
SELECT k AS key_name, count(*) AS messages
FROM unknown_keys
WHERE k NOT IN ('transactionId','productId','name','productCategory','productPrice','productQuantity',
                'productBrand','currency','customerId','transactionDate','paymentMethod','totalAmount')
GROUP BY 1
