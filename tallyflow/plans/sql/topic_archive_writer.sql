-- Messages of all topics with hexadecimal key and value and their UTC message date.
SELECT DISTINCT topic, "partition", "offset", hex(key) AS key_hex, hex(value) AS value_hex, "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS msg_date
FROM topic_archive
