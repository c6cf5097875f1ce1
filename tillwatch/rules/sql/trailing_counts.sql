SELECT transaction_id, account_number, txn_time, declines_10min, foreign_45min, txns_5min
FROM {{labelled_rows}}
WHERE NOT continuous
