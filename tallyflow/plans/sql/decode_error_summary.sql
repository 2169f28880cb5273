-- uses: transactions
-- Rejected messages per UTC message date, partition and error.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS msg_date, "partition", error, count(*) AS messages
FROM parsed WHERE error IS NOT NULL GROUP BY 1, 2, 3
