WITH t AS (SELECT DISTINCT * FROM trade_records), m AS (
  SELECT log_partition, log_offset, transactionTimestamp,
         max(epoch_us(transactionTimestamp)) OVER (ORDER BY record_ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM t)
SELECT log_partition, log_offset, transactionTimestamp,
       CASE WHEN transactionTimestamp IS NULL THEN true
            ELSE coalesce(epoch_us(transactionTimestamp) < seen - 900000000, false) END AS late
FROM m
