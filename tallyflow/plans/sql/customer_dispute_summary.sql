-- Dispute claims per customer: counts, fraud, open, amount, first and last claim.
SELECT customer_id,
       count(*) AS disputes,
       count(*) FILTER (WHERE outcome = 'fraud') AS fraud,
       count(*) FILTER (WHERE outcome IS NULL) AS open,
       sum(amount) AS amount,
       min(opened_at) AS first_opened,
       max(opened_at) AS last_opened
FROM disputes
GROUP BY customer_id
