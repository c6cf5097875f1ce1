SELECT transaction_id, account_number, txn_time, txn_type, opening_balance, amount, closing_balance, status,
       transaction_mode, category, channel, merchant_name, txn_location, country, currency,
       txn_time::DATE AS txn_date, strftime(txn_time, '%H:%M:%S') AS time_of_day,
       strftime(txn_time, '%Y_%m') AS year_month
FROM {{standardised_rows}}
WHERE txn_time IS NOT NULL AND place = 1
