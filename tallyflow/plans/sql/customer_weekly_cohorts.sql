-- uses: transactions
-- Distinct customers per weekly cohort and weeks since it.
, weeks AS (
  SELECT DISTINCT customerId, CAST(date_trunc('week', CAST(timezone('UTC', transactionDate) AS DATE)) AS DATE) AS week
  FROM current_tx WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
), cohorts AS (SELECT customerId, min(week) AS cohort_week FROM weeks GROUP BY 1)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset, count(*) AS customers
FROM weeks w JOIN cohorts c USING (customerId) GROUP BY 1, 2
