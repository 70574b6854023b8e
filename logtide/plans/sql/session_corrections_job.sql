WITH trades AS (SELECT DISTINCT * FROM trade_records), seen AS (
  SELECT *, max(epoch_us(transactionTimestamp)) OVER (ORDER BY record_ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM trades),
both_sets AS (
  SELECT *, true AS live FROM seen WHERE NOT coalesce(epoch_us(transactionTimestamp) < seen - 900000000, false)
  UNION ALL SELECT *, false FROM seen),
gaps AS (
  SELECT *, CASE WHEN epoch_us(transactionTimestamp) - lag(epoch_us(transactionTimestamp)) OVER (PARTITION BY live, customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset) <= 20000000 THEN 0 ELSE 1 END AS new_session
  FROM both_sets
  WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND industry IS NOT NULL AND transactionTimestamp IS NOT NULL),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY live, customerId, symbol, industry ORDER BY transactionTimestamp, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps),
sessions AS (
  SELECT live, customerId, symbol, industry, min(transactionTimestamp) AS session_start,
         max(transactionTimestamp) AS session_end, count(*)::BIGINT AS n
  FROM numbered GROUP BY live, customerId, symbol, industry, sid)
SELECT customerId, symbol, industry, session_start,
       CASE WHEN l.n IS NULL THEN 'added' WHEN t.n IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       t.session_end, t.n AS count, l.session_end AS live_session_end, l.n AS live_count
FROM (SELECT * FROM sessions WHERE NOT live) t
FULL JOIN (SELECT * FROM sessions WHERE live) l USING (customerId, symbol, industry, session_start)
WHERE t.n IS DISTINCT FROM l.n OR t.session_end IS DISTINCT FROM l.session_end
