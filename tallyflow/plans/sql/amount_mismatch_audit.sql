-- uses: transactions
-- Totals more than half a cent away from price (shortest decimal) times quantity.
SELECT transactionId, productPrice, productQuantity, expected, totalAmount, totalAmount - expected AS difference
FROM (
  SELECT transactionId, productPrice, productQuantity,
         CAST(round(CAST(CAST(productPrice AS VARCHAR) AS DECIMAL(24, 12)) * productQuantity, 2) AS DOUBLE) AS expected,
         totalAmount
  FROM current_tx
) t
WHERE abs(totalAmount - expected) > 0.005
