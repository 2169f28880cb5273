-- uses: transactions
-- Hours from purchase to dispute per normalised reason.
, lat AS (
  SELECT lower(trim(d.reason, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS reason_key,
         (epoch_us(d.opened_at) - epoch_us(c.transactionDate)) / 3600000000.0 AS latency_hours
  FROM disputes d JOIN current_tx c ON c.transactionId = d.transaction_id
  WHERE c.transactionDate IS NOT NULL
)
SELECT reason_key, count(*) AS disputes, avg(latency_hours) AS avg_hours, max(latency_hours) AS max_hours
FROM lat GROUP BY 1
