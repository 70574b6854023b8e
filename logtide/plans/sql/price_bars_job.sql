SELECT symbol, time_bucket(INTERVAL '1 minute', transactionTimestamp) AS bar_start,
       arg_min(sharePrice, (transactionTimestamp, log_partition, log_offset)) AS open,
       max(sharePrice) AS high, min(sharePrice) AS low,
       arg_max(sharePrice, (transactionTimestamp, log_partition, log_offset)) AS close,
       sum(coalesce(shares, 0))::BIGINT AS volume,
       CASE WHEN sum(coalesce(shares, 0)) <> 0
            THEN sum(sharePrice * coalesce(shares, 0)) / sum(coalesce(shares, 0)) END AS vwap,
       count(*) AS trades
FROM (SELECT DISTINCT * FROM trade_records)
WHERE symbol IS NOT NULL AND transactionTimestamp IS NOT NULL AND isfinite(sharePrice)
GROUP BY ALL
