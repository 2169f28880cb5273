-- uses: transactions
-- Sessions per customer: a purchase less than 30 minutes after the previous one joins its session.
, ordered AS (
  SELECT customerId, transactionDate, totalAmount,
         lag(transactionDate) OVER (PARTITION BY customerId ORDER BY transactionDate) AS prev
  FROM latest WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR transactionDate >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY customerId ORDER BY transactionDate
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT customerId, min(transactionDate) AS session_start, max(transactionDate) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS purchases, sum(totalAmount) AS spend
FROM numbered GROUP BY customerId, session_no
