WITH p AS (SELECT DISTINCT * FROM purchase_records), b AS (
  SELECT *, CASE WHEN length(department) = 6 AND (lower(department) = 'coffee' OR upper(department) = 'COFFEE') THEN 'coffee' WHEN length(department) = 11 AND (lower(department) = 'electronics' OR upper(department) = 'ELECTRONICS') THEN 'electronics' END AS branch FROM p WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL),
c AS (SELECT * FROM b WHERE branch = 'coffee'),
e AS (SELECT * FROM b WHERE branch = 'electronics'),
c2 AS (SELECT log_partition AS c_lp, log_offset AS c_lo, customerId AS c_cust, purchaseDate AS c_t, itemPurchased AS c_item, price AS c_price FROM c),
e2 AS (SELECT log_partition AS e_lp, log_offset AS e_lo, customerId AS e_cust, purchaseDate AS e_t, itemPurchased AS e_item, price AS e_price FROM e),
m AS (SELECT * FROM c2 JOIN e2 ON c_cust = e_cust AND abs(epoch_us(c_t) - epoch_us(e_t)) <= 5000000),
j AS (
  SELECT * FROM m
  UNION ALL BY NAME
  SELECT * FROM c2 WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.c_lp = c2.c_lp AND m.c_lo = c2.c_lo)
  UNION ALL BY NAME
  SELECT * FROM e2 WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.e_lp = e2.e_lp AND m.e_lo = e2.e_lo))
SELECT c_lp AS coffee_log_partition, c_lo AS coffee_log_offset, e_lp AS electronics_log_partition,
       e_lo AS electronics_log_offset, coalesce(c_cust, e_cust) AS customerId,
       c_t AS coffee_time, e_t AS electronics_time, c_item AS coffee_item, e_item AS electronics_item
FROM j
