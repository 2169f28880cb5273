-- uses: transactions
-- Purchases whose message time is more than an hour after their transactionDate.
SELECT "partition", "offset", transactionId, transactionDate, "timestamp",
       epoch_ms("timestamp") - epoch_ms(transactionDate) AS delay_ms
FROM decoded
WHERE transactionDate IS NOT NULL AND epoch_ms("timestamp") - epoch_ms(transactionDate) > 3600000
