SELECT nullif(transaction_id, '') AS transaction_id, account_number, txn_time, nullif(txn_type, '') AS txn_type,
       opening_balance, amount, closing_balance,
       nullif(COLUMNS('status|transaction_mode|category|channel|merchant_name|txn_location|country|currency'), ''),
       txn_date, time_of_day, year_month,
       is_fraud, nullif(fraud_type, '') AS fraud_type, need_monitor, nullif(monitor_type, '') AS monitor_type
FROM {{gold_curate}}
