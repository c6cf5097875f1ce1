WITH merged AS {{amendment_merge}}
SELECT transaction_id, earlier.fraud_type AS old_fraud_type, later.fraud_type AS new_fraud_type,
       earlier.monitor_type AS old_monitor_type, later.monitor_type AS new_monitor_type,
       transaction_id IN (SELECT transaction_id FROM amended_transactions) AS was_amended
FROM {{gold_curate}} AS earlier
FULL JOIN {{gold_curate: posted_transactions = merged}} AS later USING (transaction_id)
WHERE old_fraud_type IS DISTINCT FROM new_fraud_type OR old_monitor_type IS DISTINCT FROM new_monitor_type
