-- Dispute counts and amounts per normalised reason and outcome.
SELECT lower(trim(reason, E' \t\n\r\f\v')) AS reason_key, outcome, count(*) AS disputes, sum(amount) AS amount
FROM disputes
GROUP BY 1, 2
