-- uses: transactions
-- Current record per transactionId: topic messages beat history rows.
SELECT * FROM current_tx
