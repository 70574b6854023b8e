WITH co AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_offset DESC) AS r FROM company_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL),
cl AS (SELECT record_key AS key, value FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) AS r FROM client_feed WHERE record_key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL)
SELECT 'companies' AS lookup, key, value FROM co
UNION ALL
SELECT 'clients' AS lookup, key, value FROM cl
