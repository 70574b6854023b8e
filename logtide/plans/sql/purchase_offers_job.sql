WITH bought AS (
  SELECT DISTINCT customerId, itemPurchased AS item FROM purchase_records
  WHERE customerId IS NOT NULL AND itemPurchased IS NOT NULL),
buyers AS (SELECT item, count(*) AS n FROM bought GROUP BY item),
alike AS (
  SELECT a.item, b.item AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM bought a JOIN bought b ON a.customerId = b.customerId AND a.item <> b.item
  JOIN buyers x ON x.item = a.item JOIN buyers y ON y.item = b.item
  GROUP BY a.item, b.item),
scores AS (
  SELECT customerId, other, sum(likeness) AS score FROM bought JOIN alike USING (item)
  WHERE (customerId, other) NOT IN (SELECT (customerId, item) FROM bought)
  GROUP BY customerId, other)
SELECT customerId, row_number() OVER (PARTITION BY customerId ORDER BY round(score, 9) DESC, other)::INT AS rank,
       other AS item, score
FROM scores QUALIFY rank <= 5
