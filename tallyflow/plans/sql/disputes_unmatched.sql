-- uses: transactions
-- Dispute claims whose transaction id matches no current transaction.
SELECT dispute_id, transaction_id, customer_id, opened_at
FROM disputes d WHERE NOT EXISTS (SELECT 1 FROM current_tx c WHERE c.transactionId = d.transaction_id)
