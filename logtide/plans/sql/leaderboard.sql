WITH t AS (SELECT DISTINCT * FROM trade_records), o AS (
  SELECT symbol, shares, industry,
         row_number() OVER (PARTITION BY symbol ORDER BY transactionTimestamp NULLS FIRST, log_partition, log_offset) AS rn
  FROM t WHERE symbol IS NOT NULL),
s AS (
  SELECT symbol, coalesce(sum(shares), 0)::BIGINT AS shares, max(CASE WHEN rn = 1 THEN industry END) AS industry
  FROM o GROUP BY symbol), r AS (
  SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS rank, symbol, shares
  FROM s WHERE industry IS NOT NULL)
SELECT industry, string_agg(rank || ')' || symbol || ':' || format('{:,}', shares) || ' ', '' ORDER BY rank) AS leaderboard
FROM r WHERE rank <= 5 GROUP BY industry
