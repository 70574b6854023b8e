WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT log_partition, log_offset, CASE WHEN creditCardNumber IS NULL THEN NULL WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4] END AS creditCardNumber FROM p
