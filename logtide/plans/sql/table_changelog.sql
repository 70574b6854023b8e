WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT symbol, log_partition, log_offset,
       coalesce(sum(shares) OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS shares_total
FROM t WHERE symbol IS NOT NULL
