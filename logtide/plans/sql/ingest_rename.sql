SELECT TXN_ID, SMBL AS symbol, SCTR AS sector, INDSTY AS industry, SHRS AS shares, SHRPRC AS sharePrice, CSTMRID AS customerId,
       strftime(TXNTS AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || '-0400' AS transactionTimestamp
FROM txn_rows
