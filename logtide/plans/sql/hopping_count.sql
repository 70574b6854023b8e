WITH t AS (SELECT DISTINCT * FROM trade_records), c AS (SELECT * FROM t WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND industry IS NOT NULL AND transactionTimestamp IS NOT NULL), h AS (
  SELECT customerId, symbol, industry,
         unnest(generate_series((floor((epoch_us(transactionTimestamp) - 20000000) / 5000000)::BIGINT + 1) * 5000000,
                                floor(epoch_us(transactionTimestamp) / 5000000)::BIGINT * 5000000, 5000000)) AS w
  FROM c)
SELECT customerId, symbol, industry, make_timestamp(w) AS window_start, make_timestamp(w + 20000000) AS window_end,
       count(*)::BIGINT AS count
FROM h GROUP BY customerId, symbol, industry, w
