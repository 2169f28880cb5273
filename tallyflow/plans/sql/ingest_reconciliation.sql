-- uses: transactions
-- Per partition: messages = accepted + rejected + null records.
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE error IS NULL AND NOT null_record) AS accepted,
       count(error) AS rejected,
       count(*) FILTER (WHERE null_record) AS null_records
FROM parsed GROUP BY 1
