WITH t AS (SELECT DISTINCT * FROM trade_records), c AS (SELECT * FROM t WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND industry IS NOT NULL AND transactionTimestamp IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_us(transactionTimestamp) - lag(epoch_us(transactionTimestamp)) OVER (PARTITION BY customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset) <= 20000000 THEN 0 ELSE 1 END AS new_session
  FROM c),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g)
SELECT customerId, symbol, industry, min(transactionTimestamp) AS session_start,
       max(transactionTimestamp) AS session_end, count(*)::BIGINT AS count
FROM s GROUP BY customerId, symbol, industry, sid
