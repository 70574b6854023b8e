WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT log_partition, log_offset, epoch_ms(purchaseDate) AS out_key FROM p
