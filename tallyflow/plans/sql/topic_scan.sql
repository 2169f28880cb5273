-- Every message of topic transaction with its envelope, key and value as hexadecimal text.
SELECT DISTINCT hex(key) AS key_hex, hex(value) AS value_hex, topic, "partition", "offset", "timestamp"
FROM topic_archive WHERE topic = 'transaction'
