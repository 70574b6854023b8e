WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT log_partition, log_offset, zipCode, itemPurchased AS item, purchaseDate AS date,
       price * quantity AS amount
FROM p
