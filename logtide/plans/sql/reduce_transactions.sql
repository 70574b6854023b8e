WITH t AS (SELECT DISTINCT * FROM trade_records), f AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset) AS rn,
         coalesce(sum(shares) OVER (PARTITION BY symbol), 0)::BIGINT AS total
  FROM t WHERE symbol IS NOT NULL)
SELECT symbol, sector, industry, total AS shares, sharePrice, customerId, transactionTimestamp, purchase
FROM f WHERE rn = 1
