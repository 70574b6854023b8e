WITH t AS (SELECT DISTINCT * FROM trade_records), f AS (SELECT * FROM t WHERE symbol IS NOT NULL AND sharePrice IS NOT NULL AND shares IS NOT NULL),
w AS (
  SELECT symbol, log_partition, log_offset, transactionTimestamp, sharePrice, shares,
         row_number() OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset) AS n,
         avg(sharePrice) OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
         avg(shares::DOUBLE) OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av,
         list(sharePrice::DOUBLE) OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS pl,
         list(shares::DOUBLE) OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vl
  FROM f),
m AS (
  SELECT *, CASE WHEN n >= 20 THEN ap END AS cap, CASE WHEN n >= 20 THEN av END AS cav,
         CASE WHEN n > 20 THEN lag(ap) OVER (PARTITION BY symbol ORDER BY n) END AS pap,
         CASE WHEN n > 20 THEN lag(av) OVER (PARTITION BY symbol ORDER BY n) END AS pav
  FROM w),
d AS (
  SELECT *, CASE WHEN pap IS NULL THEN 0.0 WHEN pap = 0 THEN NULL ELSE (sharePrice / pap - 1) * 100 END AS pd,
            CASE WHEN pav IS NULL THEN 0.0 WHEN pav = 0 THEN NULL ELSE (shares / pav - 1) * 100 END AS sd
  FROM m), k AS (
  SELECT *, (floor(epoch_us(transactionTimestamp) / 15000000)::BIGINT + 1) * 15000000 AS tick
  FROM d WHERE transactionTimestamp IS NOT NULL),
e AS (SELECT (floor(max(epoch_us(transactionTimestamp)) / 15000000)::BIGINT + 1) * 15000000 AS end_tick FROM k),
lt AS (SELECT *, row_number() OVER (PARTITION BY symbol, tick ORDER BY transactionTimestamp DESC, log_partition DESC, log_offset DESC) AS r FROM k),
s AS (SELECT symbol, tick, pd, sd, lead(tick) OVER (PARTITION BY symbol ORDER BY tick) AS nxt FROM lt WHERE r = 1)
SELECT make_timestamp(x) AS tick, symbol, pd AS priceDifferential, sd AS shareDifferential
FROM (SELECT symbol, pd, sd, unnest(generate_series(tick, coalesce(nxt - 15000000, (SELECT end_tick FROM e)), 15000000)) AS x
      FROM s WHERE pd >= 0.02 OR sd >= 0.02)
