WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT log_partition, log_offset, customerId, symbol AS stockTicker, industry FROM t
