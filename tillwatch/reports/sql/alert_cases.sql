WITH alerts AS (
    SELECT *, txn_time > lag(txn_time) OVER (PARTITION BY account_number ORDER BY txn_time, transaction_id)
                         + INTERVAL 45 MINUTE AS after_pause
    FROM {{gold_curate}}
    WHERE (is_fraud OR need_monitor) AND account_number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_number ORDER BY txn_time) AS case_no FROM alerts
)
SELECT first(transaction_id ORDER BY txn_time, transaction_id) AS case_id, account_number,
       min(txn_time) AS first_time, max(txn_time) AS last_time, count(*) AS alert_count,
       count(*) FILTER (is_fraud) AS fraud_count, coalesce(sum(amount), 0) AS amount_sum,
       array_to_string([name FOR name IN list_sort(list_distinct(list(fraud_type) || list(monitor_type)))
                        IF name <> ''],
                       ',') AS alert_types
FROM numbered
GROUP BY account_number, case_no
