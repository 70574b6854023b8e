WITH uses AS (
  SELECT *, regexp_replace(creditCardNumber, '[^0-9]', '', 'g') AS card,
         regexp_replace(creditCardNumber, '-+$', '') AS trimmed
  FROM (SELECT DISTINCT * FROM purchase_records)
  WHERE storeId IS NOT NULL AND purchaseDate IS NOT NULL AND regexp_matches(creditCardNumber, '[0-9]')),
pairs AS (
  SELECT a.*, b.storeId AS previousStoreId, b.purchaseDate AS previousPurchaseDate
  FROM uses a JOIN uses b ON a.card = b.card AND a.storeId <> b.storeId
    AND (b.purchaseDate, b.log_partition, b.log_offset) < (a.purchaseDate, a.log_partition, a.log_offset)
  QUALIFY row_number() OVER (PARTITION BY a.log_partition, a.log_offset
                             ORDER BY b.purchaseDate DESC, b.log_partition DESC, b.log_offset DESC) = 1)
SELECT log_partition, log_offset,
       CASE WHEN len(string_split(trimmed, '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(trimmed, '-')[4] END AS creditCardNumber,
       employeeId, storeId, purchaseDate, previousStoreId, previousPurchaseDate
FROM pairs WHERE purchaseDate - previousPurchaseDate <= INTERVAL 20 MINUTE
