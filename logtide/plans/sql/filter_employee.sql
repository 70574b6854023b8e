WITH p AS (SELECT DISTINCT * FROM purchase_records)
SELECT * FROM p WHERE employeeId = '000000'
