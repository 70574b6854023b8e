WITH p AS (
  SELECT customerId, lower(department) AS department, purchaseDate
  FROM (SELECT DISTINCT * FROM purchase_records)
  WHERE customerId IS NOT NULL AND department IS NOT NULL AND purchaseDate IS NOT NULL)
SELECT a.department AS department_a, b.department AS department_b, count(*) AS pairs,
       count(DISTINCT a.customerId) AS customers
FROM p a JOIN p b ON a.customerId = b.customerId AND a.department < b.department
  AND b.purchaseDate BETWEEN a.purchaseDate - INTERVAL 20 MINUTE AND a.purchaseDate + INTERVAL 20 MINUTE
GROUP BY ALL
