WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT record_key AS key, coalesce(sum(shares), 0)::BIGINT AS shares
FROM t WHERE record_key IS NOT NULL GROUP BY record_key
