WITH held AS (
  SELECT customerId, symbol, sum(CASE WHEN purchase THEN shares ELSE -shares END)::BIGINT AS netShares,
         coalesce(sum(shares * sharePrice) FILTER (purchase), 0.0) AS spent,
         coalesce(sum(shares * sharePrice) FILTER (NOT purchase), 0.0) AS earned
  FROM (SELECT DISTINCT * FROM trade_records)
  WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND shares IS NOT NULL AND purchase IS NOT NULL
    AND isfinite(sharePrice)
  GROUP BY ALL),
prices AS (
  SELECT record_key, price FROM ticker_records WHERE record_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) = 1),
names AS (
  SELECT record_key, value FROM client_feed WHERE record_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) = 1)
SELECT customerId, held.symbol, netShares, spent, earned, price, netShares * price AS marketValue,
       value AS customerName
FROM held LEFT JOIN prices ON prices.record_key = held.symbol LEFT JOIN names ON names.record_key = customerId
