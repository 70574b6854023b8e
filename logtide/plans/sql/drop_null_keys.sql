WITH t AS (SELECT DISTINCT * FROM trade_records)
SELECT * FROM t WHERE record_key IS NOT NULL
