SELECT * FROM trade_records
