WITH small AS (
    SELECT transaction_id, account_number, txn_time, amount
    FROM posted_transactions
    WHERE txn_type = 'Payment' AND upper(transaction_mode) = 'ONLINE' AND amount BETWEEN 1 AND 15
      AND txn_time IS NOT NULL
), spans AS (
    SELECT account_number, txn_time AS span_end,
           count(*) OVER (PARTITION BY account_number ORDER BY txn_time RANGE INTERVAL 300 SECOND PRECEDING) AS held
    FROM small
)
SELECT small.*, max(held) AS peak_count
FROM small JOIN spans USING (account_number)
WHERE span_end BETWEEN txn_time AND txn_time + INTERVAL 300 SECOND
GROUP BY ALL
HAVING peak_count >= 4
