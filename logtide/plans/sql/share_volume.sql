WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT log_partition, log_offset, symbol, shares, industry FROM t
