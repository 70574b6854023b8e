WITH b AS (SELECT DISTINCT * FROM beer_records)
SELECT log_partition, log_offset, CASE WHEN currency = 'DOLLARS' THEN 'domestic' ELSE 'international' END AS route, currency FROM b
