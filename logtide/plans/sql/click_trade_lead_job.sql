WITH events AS (
  SELECT record_key AS symbol, epoch_us(timestamp) // 15000000 AS i, 1 AS click
  FROM (SELECT DISTINCT * FROM click_records) WHERE record_key IS NOT NULL AND timestamp IS NOT NULL
  UNION ALL
  SELECT record_key, epoch_us(transactionTimestamp) // 15000000, 0
  FROM (SELECT DISTINCT * FROM trade_records) WHERE record_key IS NOT NULL AND transactionTimestamp IS NOT NULL),
symbols AS (
  SELECT symbol, sum(click)::BIGINT AS clicks, sum(1 - click)::BIGINT AS trades FROM events
  GROUP BY symbol HAVING clicks > 0 AND trades > 0),
intervals AS (SELECT unnest(range(min(i), max(i) + 1)) AS i FROM events),
counts AS (SELECT symbol, i, sum(click) AS x, sum(1 - click) AS y FROM events GROUP BY symbol, i),
every AS (
  SELECT s.symbol, n.i, coalesce(x, 0) AS x, coalesce(y, 0) AS y
  FROM symbols s CROSS JOIN intervals n LEFT JOIN counts c ON c.symbol = s.symbol AND c.i = n.i),
later AS (
  SELECT symbol, lag, x, lead(y, lag) OVER (PARTITION BY symbol, lag ORDER BY i) AS y
  FROM every CROSS JOIN (SELECT unnest(range(5))::INT AS lag))
SELECT symbol, lag, any_value(clicks) AS clicks, any_value(trades) AS trades,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM later JOIN symbols USING (symbol) WHERE y IS NOT NULL GROUP BY symbol, lag
