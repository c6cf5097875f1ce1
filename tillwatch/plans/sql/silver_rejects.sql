SELECT transaction_id, account_number, amount, if(txn_time IS NULL, 'bad_time', 'duplicate') AS reason,
       if(txn_time IS NULL, raw_time, NULL) AS raw_time, txn_time
FROM {{standardised_rows}}
WHERE txn_time IS NULL OR place > 1
