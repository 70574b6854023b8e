WITH b AS (SELECT DISTINCT * FROM beer_records)
SELECT log_partition, log_offset, CASE WHEN currency IN ('EURO', 'POUNDS') THEN 'DOLLARS' ELSE currency END AS currency, CASE WHEN currency = 'DOLLARS' THEN totalSale WHEN currency = 'EURO' THEN CAST(printf('%.2f', totalSale / 1.09) AS DOUBLE) WHEN currency = 'POUNDS' THEN CAST(printf('%.2f', totalSale / 1.2929) AS DOUBLE) END AS totalSale, numberCases, beerType FROM b
