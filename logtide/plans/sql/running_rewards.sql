WITH p AS (SELECT DISTINCT * FROM purchase_records), r AS (
  SELECT log_partition, log_offset, purchaseDate,
         coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
         price * quantity AS purchaseTotal,
         trunc(price * quantity)::BIGINT AS currentRewardPoints
  FROM p)
SELECT log_partition, log_offset, customerId, purchaseTotal,
       coalesce(sum(currentRewardPoints) OVER (PARTITION BY customerId
           ORDER BY purchaseDate NULLS FIRST, log_partition, log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS totalRewardPoints,
       currentRewardPoints, 0 AS daysFromLastPurchase
FROM r
