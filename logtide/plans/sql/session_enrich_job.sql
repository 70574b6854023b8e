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
co AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_offset DESC) AS r FROM company_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL),
cl AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) AS r FROM client_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL)
SELECT s.customerId, s.symbol AS stockTicker, s.industry, s.session_start AS window_start, s.session_end AS window_end,
       s.count AS summaryCount, cl.value AS customerName, co.value AS companyName
FROM sess s LEFT JOIN co ON s.symbol = co.key LEFT JOIN cl ON s.customerId = cl.key
