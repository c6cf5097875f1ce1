SELECT transaction_id, account_number, txn_time, year_month, is_fraud, fraud_type, need_monitor, monitor_type
FROM {{gold_curate}}
WHERE year_month = '2024_03'
