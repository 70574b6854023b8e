WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT symbol AS tickerSymbol, coalesce(sum(sharePrice), 0.0) AS amount,
       coalesce(sum(CASE WHEN purchase THEN shares END), 0)::BIGINT AS sharesPurchased,
       coalesce(sum(CASE WHEN NOT purchase THEN shares END), 0)::BIGINT AS sharesSold
FROM t WHERE symbol IS NOT NULL GROUP BY symbol
