WITH RECURSIVE placed AS MATERIALIZED (FROM {{gold_curate}} WHERE account_number IS NOT NULL),
starts AS (
    SELECT account_number, min(txn_time) AS txn_time FROM placed WHERE is_fraud GROUP BY account_number
    UNION ALL
    SELECT account_number, min(placed.txn_time)
    FROM starts JOIN placed USING (account_number)
    WHERE is_fraud AND placed.txn_time > starts.txn_time + INTERVAL 24 HOUR
    GROUP BY account_number
), blocks AS (
    SELECT min(transaction_id) AS trigger_id, account_number, txn_time AS blocked_at,
           min_by(fraud_type, transaction_id) AS fraud_type
    FROM starts JOIN placed USING (account_number, txn_time)
    WHERE is_fraud
    GROUP BY ALL
), spending AS (
    SELECT transaction_id, account_number, txn_time, amount::DECIMAL(18, 2) AS amount, confirmed_fraud
    FROM placed LEFT JOIN fraud_reviews USING (transaction_id)
    WHERE status = 'COMPLETED' AND amount > 0 AND txn_type IN ('Payment', 'Withdrawal', 'Transfer')
)
SELECT blocks.*, count(transaction_id) AS stopped_rows,
       coalesce(sum(amount) FILTER (confirmed_fraud), 0)::DOUBLE AS confirmed_amount,
       coalesce(sum(amount) FILTER (NOT confirmed_fraud), 0)::DOUBLE AS cleared_amount,
       coalesce(sum(amount) FILTER (confirmed_fraud IS NULL), 0)::DOUBLE AS undecided_amount
FROM blocks LEFT JOIN spending
  ON spending.account_number = blocks.account_number AND txn_time <= blocked_at + INTERVAL 24 HOUR
 AND (txn_time > blocked_at OR txn_time = blocked_at AND transaction_id > trigger_id)
GROUP BY ALL
