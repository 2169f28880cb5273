-- uses: transactions
-- Daily revenue per currency less the disputes refunded on that day.
, booked AS (
  SELECT CAST(timezone('UTC', transactionDate) AS DATE) AS day, currency, totalAmount AS gross, 0.0::DOUBLE AS refunds
  FROM current_tx WHERE transactionDate IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('UTC', k.closed_at) AS DATE), c.currency, 0.0, coalesce(d.amount, 0)
  FROM disputes d JOIN (SELECT DISTINCT * FROM dispute_closures) k USING (dispute_id)
  JOIN current_tx c ON c.transactionId = d.transaction_id
  WHERE d.outcome IN ('fraud', 'merchant_error') AND c.transactionDate IS NOT NULL
)
SELECT day, currency, sum(gross) AS gross, sum(refunds) AS refunds, sum(gross) - sum(refunds) AS net
FROM booked GROUP BY ALL
