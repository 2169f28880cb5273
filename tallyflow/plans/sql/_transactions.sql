-- Transaction messages decoded by the strict binding rules, in plain SQL:
--   parsed     every distinct message of topic 'transaction' with error, null_record and the typed fields
--   decoded    accepted messages (error null, not a null record)
--   latest     one record per transactionId: the delivery with the greatest (timestamp, partition, offset)
--   current_tx history rows merged with decoded messages, topic messages winning
-- Report queries are appended after these definitions.
WITH msg AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp"
  FROM topic_archive WHERE topic = 'transaction'
),
txt AS (
  SELECT *,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty' END AS empty_err,
         try(decode(value)) AS body
  FROM msg
),
lead AS (
  SELECT *,
         body IS NOT NULL AND regexp_matches(body, '^[ \t\r\n]*null([ \t\r\n,:\[\]{}"].*)?$', 's') AS null_record,
         ltrim(body, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed
  FROM txt
),
-- The first complete JSON object at the start of the text; text after it is ignored.
whole AS (
  SELECT *, CASE WHEN empty_err IS NULL AND body IS NOT NULL AND NOT null_record AND json_valid(trimmed)
                 THEN trimmed END AS obj_text
  FROM lead
),
prefix AS (
  SELECT w."partition", w."offset", min(pos) AS stop
  FROM whole w, unnest(generate_series(1, length(w.trimmed))) AS g(pos)
  WHERE w.empty_err IS NULL AND w.body IS NOT NULL AND NOT w.null_record AND w.obj_text IS NULL
    AND substr(w.trimmed, pos, 1) = '}' AND json_valid(substr(w.trimmed, 1, pos))
  GROUP BY 1, 2
),
objs AS (
  SELECT w.*, coalesce(w.obj_text, substr(w.trimmed, 1, p.stop)) AS obj
  FROM whole w LEFT JOIN prefix p ON w."partition" = p."partition" AND w."offset" = p."offset"
),
shaped AS (
  SELECT *, obj IS NOT NULL AND json_type(obj) = 'OBJECT'
            AND NOT regexp_matches(obj, ':\s*-?(NaN|Infinity)\s*[,}]') AS is_object
  FROM objs
),
entries AS (
  SELECT s."partition", s."offset", e.key AS k, CAST(e.value AS VARCHAR) AS v, e.type AS t, e.id AS pos
  FROM shaped s, json_each(s.obj) e
  WHERE s.is_object
),
last_entry AS (
  SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY "partition", "offset", k ORDER BY pos DESC) = 1
),
fields AS (
  SELECT "partition", "offset",
    bool_or(k NOT IN ('transactionId','productId','name','productCategory','productPrice','productQuantity',
                      'productBrand','currency','customerId','transactionDate','paymentMethod','totalAmount')) AS unknown,
    max(v) FILTER (WHERE k = 'transactionId') AS v_transactionId, max(t) FILTER (WHERE k = 'transactionId') AS t_transactionId,
    max(v) FILTER (WHERE k = 'productId') AS v_productId, max(t) FILTER (WHERE k = 'productId') AS t_productId,
    max(v) FILTER (WHERE k = 'name') AS v_name, max(t) FILTER (WHERE k = 'name') AS t_name,
    max(v) FILTER (WHERE k = 'productCategory') AS v_productCategory, max(t) FILTER (WHERE k = 'productCategory') AS t_productCategory,
    max(v) FILTER (WHERE k = 'productPrice') AS v_productPrice, max(t) FILTER (WHERE k = 'productPrice') AS t_productPrice,
    max(v) FILTER (WHERE k = 'productQuantity') AS v_productQuantity, max(t) FILTER (WHERE k = 'productQuantity') AS t_productQuantity,
    max(v) FILTER (WHERE k = 'productBrand') AS v_productBrand, max(t) FILTER (WHERE k = 'productBrand') AS t_productBrand,
    max(v) FILTER (WHERE k = 'currency') AS v_currency, max(t) FILTER (WHERE k = 'currency') AS t_currency,
    max(v) FILTER (WHERE k = 'customerId') AS v_customerId, max(t) FILTER (WHERE k = 'customerId') AS t_customerId,
    max(v) FILTER (WHERE k = 'transactionDate') AS v_transactionDate, max(t) FILTER (WHERE k = 'transactionDate') AS t_transactionDate,
    max(v) FILTER (WHERE k = 'paymentMethod') AS v_paymentMethod, max(t) FILTER (WHERE k = 'paymentMethod') AS t_paymentMethod,
    max(v) FILTER (WHERE k = 'totalAmount') AS v_totalAmount, max(t) FILTER (WHERE k = 'totalAmount') AS t_totalAmount
  FROM last_entry GROUP BY 1, 2
),
typed AS (
  SELECT "partition", "offset", unknown,
    -- string fields: a JSON string unescaped, another scalar as its text, an object or array rejected
    CASE WHEN t_transactionId = 'VARCHAR' THEN json_extract_string(v_transactionId, '$') WHEN t_transactionId NOT IN ('OBJECT','ARRAY','NULL') THEN v_transactionId END AS transactionId,
    CASE WHEN t_productId = 'VARCHAR' THEN json_extract_string(v_productId, '$') WHEN t_productId NOT IN ('OBJECT','ARRAY','NULL') THEN v_productId END AS productId,
    CASE WHEN t_name = 'VARCHAR' THEN json_extract_string(v_name, '$') WHEN t_name NOT IN ('OBJECT','ARRAY','NULL') THEN v_name END AS name,
    CASE WHEN t_productCategory = 'VARCHAR' THEN json_extract_string(v_productCategory, '$') WHEN t_productCategory NOT IN ('OBJECT','ARRAY','NULL') THEN v_productCategory END AS productCategory,
    CASE WHEN t_productBrand = 'VARCHAR' THEN json_extract_string(v_productBrand, '$') WHEN t_productBrand NOT IN ('OBJECT','ARRAY','NULL') THEN v_productBrand END AS productBrand,
    CASE WHEN t_customerId = 'VARCHAR' THEN json_extract_string(v_customerId, '$') WHEN t_customerId NOT IN ('OBJECT','ARRAY','NULL') THEN v_customerId END AS customerId,
    CASE WHEN t_paymentMethod = 'VARCHAR' THEN json_extract_string(v_paymentMethod, '$') WHEN t_paymentMethod NOT IN ('OBJECT','ARRAY','NULL') THEN v_paymentMethod END AS paymentMethod,
    (coalesce(t_transactionId, '') IN ('OBJECT','ARRAY') OR coalesce(t_productId, '') IN ('OBJECT','ARRAY')
      OR coalesce(t_name, '') IN ('OBJECT','ARRAY') OR coalesce(t_productCategory, '') IN ('OBJECT','ARRAY')
      OR coalesce(t_productBrand, '') IN ('OBJECT','ARRAY') OR coalesce(t_customerId, '') IN ('OBJECT','ARRAY')
      OR coalesce(t_paymentMethod, '') IN ('OBJECT','ARRAY')) AS bad_string,
    -- number fields: a JSON number, or numeric text; missing or null gives 0
    CASE WHEN t_productPrice IS NULL OR t_productPrice = 'NULL' THEN 0.0
         WHEN t_productPrice IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(v_productPrice AS DOUBLE)
         WHEN t_productPrice = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v_productPrice, '$')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN CAST(trim(json_extract_string(v_productPrice, '$')) AS DOUBLE) END AS productPrice,
    CASE WHEN t_currency IS NULL OR t_currency = 'NULL' THEN 0.0
         WHEN t_currency IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(v_currency AS DOUBLE)
         WHEN t_currency = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v_currency, '$')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN CAST(trim(json_extract_string(v_currency, '$')) AS DOUBLE) END AS currency,
    CASE WHEN t_totalAmount IS NULL OR t_totalAmount = 'NULL' THEN 0.0
         WHEN t_totalAmount IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(v_totalAmount AS DOUBLE)
         WHEN t_totalAmount = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v_totalAmount, '$')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN CAST(trim(json_extract_string(v_totalAmount, '$')) AS DOUBLE) END AS totalAmount,
    CASE WHEN t_productQuantity IS NULL OR t_productQuantity = 'NULL' THEN 0.0
         WHEN t_productQuantity IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(v_productQuantity AS DOUBLE)
         WHEN t_productQuantity = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v_productQuantity, '$')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN CAST(trim(json_extract_string(v_productQuantity, '$')) AS DOUBLE) END AS quantity_number,
    -- transactionDate: an integer is epoch milliseconds; ISO-8601 text with 'T' (no zone: UTC)
    CASE WHEN t_transactionDate IN ('UBIGINT','BIGINT') THEN TRY_CAST(v_transactionDate AS BIGINT)
         WHEN t_transactionDate = 'VARCHAR'
              AND regexp_full_match(json_extract_string(v_transactionDate, '$'),
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
           THEN CAST(floor(epoch_us(TRY_CAST(
                  regexp_replace(json_extract_string(v_transactionDate, '$'), '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]|$)', '\1:00\2')
                  || CASE WHEN regexp_matches(json_extract_string(v_transactionDate, '$'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN '' ELSE 'Z' END
                  AS TIMESTAMPTZ)) / 1000) AS BIGINT)
    END AS date_ms,
    t_transactionDate IS NOT NULL AND t_transactionDate <> 'NULL' AS date_present
  FROM fields
),
parsed AS (
  SELECT s."partition", s."offset", s.key, s.value, s."timestamp", s.null_record,
    CASE WHEN s.empty_err IS NOT NULL THEN 'empty'
         WHEN s.body IS NULL THEN 'malformed'
         WHEN s.null_record THEN NULL
         WHEN NOT s.is_object THEN 'malformed'
         WHEN coalesce(f.unknown, false) THEN 'unknown_field'
         WHEN f.bad_string OR f.productPrice IS NULL OR f.currency IS NULL OR f.totalAmount IS NULL
              OR f.quantity_number IS NULL OR trunc(f.quantity_number) NOT BETWEEN -2147483648 AND 2147483647
              OR (f.date_present AND f.date_ms IS NULL) THEN 'bad_value'
    END AS error,
    f.transactionId, f.productId, f.name, f.productCategory, f.productPrice,
    CASE WHEN trunc(f.quantity_number) BETWEEN -2147483648 AND 2147483647
         THEN CAST(trunc(f.quantity_number) AS INTEGER) END AS productQuantity_raw,
    f.productBrand, f.currency, f.customerId, f.date_ms, f.paymentMethod, f.totalAmount
  FROM shaped s LEFT JOIN typed f ON s."partition" = f."partition" AND s."offset" = f."offset"
),
decoded AS (
  SELECT "partition", "offset", key, "timestamp",
         transactionId, productId, name, productCategory, productPrice,
         productQuantity_raw AS productQuantity, productBrand, currency, customerId,
         timezone('UTC', make_timestamp(date_ms * 1000)) AS transactionDate, paymentMethod, totalAmount
  FROM parsed WHERE error IS NULL AND NOT null_record
),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY transactionId) AS deliveries
  FROM decoded WHERE transactionId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
current_tx AS (
  SELECT transactionId, productId, name, productCategory, productPrice, productQuantity, productBrand,
         currency, customerId, transactionDate, paymentMethod, totalAmount, origin, src_partition, src_offset
  FROM (
    SELECT *, 1 AS o, "timestamp" AS t, 'topic' AS origin, "partition" AS src_partition, "offset" AS src_offset
    FROM decoded WHERE transactionId IS NOT NULL
    UNION ALL BY NAME
    SELECT transactionId, productId, name, productCategory, productPrice, productQuantity, productBrand,
           currency, customerId, transactionDate, paymentMethod, totalAmount,
           0 AS o, landed_at AS t, 'history' AS origin, src_partition, src_offset
    FROM txn_history WHERE transactionId IS NOT NULL
  ) c
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY o DESC, t DESC, src_partition DESC, src_offset DESC) = 1
)
