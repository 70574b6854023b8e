SELECT SMBL AS symbol, coalesce(sum(SHRS), 0)::BIGINT AS shares FROM txn_rows WHERE SMBL IS NOT NULL GROUP BY SMBL
