SELECT transaction_id, lag(transaction_id) OVER alike AS earlier_id, account_number, amount,
       (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER alike)) / 1e6 AS gap_seconds
FROM posted_transactions
WHERE txn_type = 'Payment' AND upper(status) = 'COMPLETED' AND account_number IS NOT NULL AND txn_time IS NOT NULL
  AND amount > 0 AND lower(trim(merchant_name, ' ')) NOT IN ('', 'n/a')
WINDOW alike AS (PARTITION BY account_number, lower(trim(merchant_name, ' ')), amount ORDER BY txn_time, transaction_id)
QUALIFY gap_seconds <= 120
