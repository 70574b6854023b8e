WITH p AS (SELECT DISTINCT * FROM purchase_records), b AS (
  SELECT *, CASE WHEN length(department) = 6 AND (lower(department) = 'coffee' OR upper(department) = 'COFFEE') THEN 'coffee' WHEN length(department) = 11 AND (lower(department) = 'electronics' OR upper(department) = 'ELECTRONICS') THEN 'electronics' END AS branch FROM p WHERE customerId IS NOT NULL AND purchaseDate IS NOT NULL),
c AS (SELECT * FROM b WHERE branch = 'coffee'),
e AS (SELECT * FROM b WHERE branch = 'electronics')
SELECT c.log_partition AS coffee_log_partition, c.log_offset AS coffee_log_offset,
       e.log_partition AS electronics_log_partition, e.log_offset AS electronics_log_offset, c.customerId AS customerId,
       list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
       coalesce(c.price, 0.0) + coalesce(e.price, 0.0) AS totalAmount,
       c.purchaseDate AS firstPurchaseTime, e.purchaseDate AS secondPurchaseTime
FROM c JOIN e ON c.customerId = e.customerId
 AND abs(epoch_us(c.purchaseDate) - epoch_us(e.purchaseDate)) <= 1200000000
