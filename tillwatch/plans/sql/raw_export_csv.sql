SELECT nullif(transaction_id, '') AS transaction_id, account_number, nullif(COLUMNS('txn_time|txn_type'), ''),
       opening_balance, amount, closing_balance,
       nullif(COLUMNS('status|transaction_mode|category|channel|merchant_name|txn_location|country|currency'), ''),
       strftime(landed_at, '%Y_%m') AS delivery_month
FROM raw_transactions
