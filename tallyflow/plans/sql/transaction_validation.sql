-- uses: transactions
-- Every transaction message with its first validation error and null-record flag.
SELECT "partition", "offset", error, null_record FROM parsed
