WITH heads AS (SELECT DISTINCT * FROM news_feed WHERE record_key IS NOT NULL AND value IS NOT NULL),
trades AS (
  SELECT DISTINCT * FROM trade_records
  WHERE symbol IS NOT NULL AND industry IS NOT NULL AND shares IS NOT NULL AND transactionTimestamp IS NOT NULL
    AND sharePrice > 0 AND isfinite(sharePrice)),
sides AS (
  SELECT h.log_partition, h.log_offset, t.symbol,
         sum(shares) FILTER (transactionTimestamp < h.record_ts) AS sold_before,
         sum(shares) FILTER (transactionTimestamp >= h.record_ts) AS sold_after,
         avg(sharePrice) FILTER (transactionTimestamp >= h.record_ts) / avg(sharePrice) FILTER (transactionTimestamp < h.record_ts) AS ratio
  FROM heads h JOIN trades t ON t.industry = h.record_key
    AND transactionTimestamp >= h.record_ts - INTERVAL 15 MINUTE AND transactionTimestamp < h.record_ts + INTERVAL 15 MINUTE
  GROUP BY ALL)
SELECT h.log_partition, h.log_offset, h.record_key AS industry, h.value AS news,
       coalesce(sum(sold_before), 0)::BIGINT AS sharesBefore, coalesce(sum(sold_after), 0)::BIGINT AS sharesAfter,
       count(ratio) AS symbols, avg(ratio) AS priceRatio
FROM heads h LEFT JOIN sides s ON s.log_partition = h.log_partition AND s.log_offset = h.log_offset
GROUP BY ALL
