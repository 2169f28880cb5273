-- The payload of every transaction message, metadata dropped.
SELECT DISTINCT "partition", "offset", hex(value) AS value_hex FROM topic_archive WHERE topic = 'transaction'
