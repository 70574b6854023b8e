WITH l AS (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) AS r FROM ticker_records WHERE record_key IS NOT NULL)
SELECT record_key, price, symbol FROM l WHERE r = 1 AND NOT (price IS NULL AND symbol IS NULL)
