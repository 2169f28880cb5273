-- uses: transactions
-- Rejected messages republished with key, value, error and source position.
SELECT "partition" AS source_partition, "offset" AS source_offset, hex(key) AS key_hex, hex(value) AS value_hex, error
FROM parsed WHERE error IS NOT NULL
