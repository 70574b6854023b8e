WITH b AS (SELECT DISTINCT * FROM beer_records), f AS (
  SELECT *, CASE WHEN record_ms >= 0 THEN record_ms
                 ELSE max(CASE WHEN record_ms >= 0 THEN record_ms END) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS event_ms
  FROM b)
SELECT log_partition, log_offset, record_ms, event_ms FROM f WHERE event_ms IS NOT NULL
