-- uses: transactions
-- Per UTC message day: archived rows, copies and the validation outcome of distinct messages.
, raw_rows AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS msg_date, count(*) AS archived_rows
  FROM topic_archive WHERE topic = 'transaction' GROUP BY 1
), per_day AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS msg_date, count(*) AS messages,
         count(*) FILTER (WHERE error IS NULL AND NOT null_record) AS accepted,
         count(error) AS rejected,
         count(*) FILTER (WHERE null_record) AS null_records,
         count(*) FILTER (WHERE value IS NULL) AS tombstones
  FROM parsed GROUP BY 1
)
SELECT r.msg_date, r.archived_rows, p.messages, r.archived_rows - p.messages AS copies,
       p.accepted, p.rejected, p.null_records, p.tombstones
FROM raw_rows r JOIN per_day p ON r.msg_date = p.msg_date
