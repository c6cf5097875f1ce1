SELECT transaction_id, txn_time, strftime(txn_time, '%Y_%m') AS year_month,
       row_number() OVER (ORDER BY txn_time, transaction_id) AS sequence_no,
       row_number() OVER (PARTITION BY year_month ORDER BY txn_time, transaction_id) AS month_sequence_no
FROM posted_transactions
WHERE txn_time IS NOT NULL
