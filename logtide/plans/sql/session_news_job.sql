WITH t AS (SELECT DISTINCT * FROM trade_records), c AS (SELECT * FROM t WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND industry IS NOT NULL AND transactionTimestamp IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_us(transactionTimestamp) - lag(epoch_us(transactionTimestamp)) OVER (PARTITION BY customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset) <= 20000000 THEN 0 ELSE 1 END AS new_session
  FROM c),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g),
sess AS (SELECT customerId, symbol, industry, min(transactionTimestamp) AS session_start,
       max(transactionTimestamp) AS session_end, count(*)::BIGINT AS count
FROM s GROUP BY customerId, symbol, industry, sid),
n AS (SELECT DISTINCT * FROM news_feed WHERE record_key IS NOT NULL),
m AS (
  SELECT s.customerId, s.symbol, s.industry, s.session_start, n.value,
         row_number() OVER (PARTITION BY s.customerId, s.symbol, s.industry, s.session_start ORDER BY n.record_ts DESC, n.log_partition DESC, n.log_offset DESC) AS r
  FROM sess s JOIN n ON n.record_key = s.industry AND n.record_ts <= s.session_end)
SELECT s.customerId, s.symbol, s.industry, s.session_start, s.session_end, s.count, m.value AS news,
       s.count || ' shares purchased ' || s.count || ' related news ' || coalesce(m.value, 'null') AS message
FROM sess s LEFT JOIN m ON m.customerId = s.customerId AND m.symbol = s.symbol AND m.industry = s.industry
 AND m.session_start = s.session_start AND m.r = 1
