WITH t AS (SELECT DISTINCT * FROM trade_records), n AS (SELECT DISTINCT * FROM news_feed WHERE record_key IS NOT NULL),
m AS (
  SELECT t.log_partition, t.log_offset, n.value,
         row_number() OVER (PARTITION BY t.log_partition, t.log_offset ORDER BY n.record_ts DESC, n.log_partition DESC, n.log_offset DESC) AS r
  FROM t JOIN n ON n.record_key = t.industry AND n.record_ts <= t.transactionTimestamp)
SELECT t.log_partition, t.log_offset, t.symbol, t.industry, t.transactionTimestamp, m.value AS news
FROM t LEFT JOIN m ON m.log_partition = t.log_partition AND m.log_offset = t.log_offset AND m.r = 1
