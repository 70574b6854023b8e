WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT * FROM (
  SELECT log_partition, log_offset, CASE WHEN length(department) = 6 AND (lower(department) = 'coffee' OR upper(department) = 'COFFEE') THEN 'coffee' WHEN length(department) = 11 AND (lower(department) = 'electronics' OR upper(department) = 'ELECTRONICS') THEN 'electronics' END AS branch, customerId, department FROM p
) WHERE branch IS NOT NULL
