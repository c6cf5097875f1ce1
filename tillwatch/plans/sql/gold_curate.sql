SELECT transaction_id, account_number, txn_time, txn_type, opening_balance, amount, closing_balance, status,
       transaction_mode, category, channel, merchant_name, txn_location, country, currency,
       txn_time::DATE AS txn_date, strftime(txn_time, '%H:%M:%S') AS time_of_day, month_key AS year_month,
       is_fraud, fraud_type, need_monitor, monitor_type
FROM {{labelled_rows}}
WHERE NOT continuous
