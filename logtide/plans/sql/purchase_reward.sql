WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT log_partition, log_offset,
       coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS customerId,
       price * quantity AS purchaseTotal,
       trunc(price * quantity)::BIGINT AS totalRewardPoints,
       trunc(price * quantity)::BIGINT AS currentRewardPoints,
       0 AS daysFromLastPurchase
FROM p
