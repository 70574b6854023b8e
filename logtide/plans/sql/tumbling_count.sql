WITH t AS (SELECT DISTINCT * FROM trade_records), c AS (SELECT * FROM t WHERE customerId IS NOT NULL AND symbol IS NOT NULL AND industry IS NOT NULL AND transactionTimestamp IS NOT NULL)
SELECT customerId, symbol, industry, make_timestamp(w) AS window_start, make_timestamp(w + 20000000) AS window_end,
       count(*)::BIGINT AS count
FROM (SELECT *, floor(epoch_us(transactionTimestamp) / 20000000)::BIGINT * 20000000 AS w FROM c)
GROUP BY customerId, symbol, industry, w
