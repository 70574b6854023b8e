SELECT * FROM txn_rows
