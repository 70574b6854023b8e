SELECT TXN_ID, SMBL AS key, SMBL AS symbol FROM txn_rows
