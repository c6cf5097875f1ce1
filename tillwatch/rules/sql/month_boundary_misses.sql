WITH labelled AS {{labelled_rows}}
SELECT transaction_id, monthly.account_number, monthly.txn_time, monthly.fraud_type, monthly.monitor_type,
       whole.fraud_type AS continuous_fraud_type, whole.monitor_type AS continuous_monitor_type
FROM labelled AS monthly JOIN labelled AS whole USING (transaction_id)
WHERE whole.continuous AND NOT monthly.continuous
  AND (monthly.fraud_type <> whole.fraud_type OR monthly.monitor_type <> whole.monitor_type)
