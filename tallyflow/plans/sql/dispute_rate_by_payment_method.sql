-- uses: transactions
-- Share of current transactions disputed, and confirmed as fraud, per normalised payment method.
, flags AS (
  SELECT transaction_id, bool_or(coalesce(outcome = 'fraud', false)) AS any_fraud FROM disputes GROUP BY 1
)
SELECT lower(trim(c.paymentMethod, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS payment_method, count(*) AS transactions,
       count(f.transaction_id) AS disputed, count(*) FILTER (WHERE f.any_fraud) AS fraud,
       count(f.transaction_id) / count(*) AS dispute_rate
FROM current_tx c LEFT JOIN flags f ON f.transaction_id = c.transactionId GROUP BY 1
