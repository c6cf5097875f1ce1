SELECT transaction_id, account_number, strftime(txn_time, '%Y-%m-%d %H:%M:%S') AS txn_time,
       nullif(txn_type, 'N/A') AS txn_type, opening_balance, amount, closing_balance,
       lower(nullif(status, 'N/A')) AS status, nullif(COLUMNS('transaction_mode|category'), 'N/A'),
       lower(nullif(channel, 'N/A')) AS channel, nullif(COLUMNS('merchant_name|txn_location'), 'N/A'),
       lower(nullif(country, 'N/A')) AS country, nullif(currency, 'N/A') AS currency
FROM posted_transactions
