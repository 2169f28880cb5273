-- uses: transactions
-- Rejected transaction messages with their error and payload bytes as hexadecimal text.
SELECT "partition", "offset", error, hex(value) AS value_hex FROM parsed WHERE error IS NOT NULL
