SELECT transaction_id, account_number, txn_time, opening_balance, lag(transaction_id) OVER history AS previous_id,
       lag(closing_balance) OVER history AS previous_closing, round(opening_balance - previous_closing, 2) AS difference
FROM posted_transactions
WHERE account_number IS NOT NULL AND txn_time IS NOT NULL
WINDOW history AS (PARTITION BY account_number ORDER BY txn_time, transaction_id)
QUALIFY difference <> 0
