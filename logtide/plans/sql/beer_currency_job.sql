WITH b AS (SELECT DISTINCT * FROM beer_records), f AS (
  SELECT *, CASE WHEN record_ms >= 0 THEN record_ms
                 ELSE max(CASE WHEN record_ms >= 0 THEN record_ms END) OVER (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS event_ms
  FROM b)
SELECT log_partition, log_offset, event_ms, CASE WHEN currency = 'DOLLARS' THEN 'domestic' ELSE 'international' END AS route,
       CASE WHEN currency IN ('EURO', 'POUNDS') THEN 'DOLLARS' ELSE currency END AS currency, CASE WHEN currency = 'DOLLARS' THEN totalSale WHEN currency = 'EURO' THEN CAST(printf('%.2f', totalSale / 1.09) AS DOUBLE) WHEN currency = 'POUNDS' THEN CAST(printf('%.2f', totalSale / 1.2929) AS DOUBLE) END AS totalSale, numberCases, beerType
FROM f WHERE event_ms IS NOT NULL
