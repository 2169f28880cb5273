-- uses: transactions
-- Dispute claims and amounts per normalised product category and outcome.
SELECT lower(trim(c.productCategory, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category, d.outcome, count(*) AS disputes, sum(d.amount) AS amount
FROM disputes d JOIN current_tx c ON c.transactionId = d.transaction_id
GROUP BY 1, 2
