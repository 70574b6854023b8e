WITH t AS (SELECT DISTINCT * FROM trade_records), co AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_offset DESC) AS r FROM company_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL),
cl AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) AS r FROM client_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL)
SELECT t.log_partition, t.log_offset, t.symbol, t.customerId, co.value AS companyName, cl.value AS customerName
FROM t LEFT JOIN co ON t.symbol = co.key LEFT JOIN cl ON t.customerId = cl.key
