-- Latest value per topic, partition and key; keys whose latest value is a tombstone are dropped.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_archive WHERE key IS NOT NULL),
latest AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
)
SELECT topic, "partition", hex(key) AS key_hex, "offset", hex(value) AS value_hex
FROM latest WHERE value IS NOT NULL
