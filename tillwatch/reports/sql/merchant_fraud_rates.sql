SELECT coalesce(lower(trim(merchant_name, ' ')), 'n/a') AS merchant_key, count(*) AS txn_count,
       count(DISTINCT account_number) AS account_count, count(*) FILTER (is_fraud) AS fraud_count,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount, fraud_count / txn_count AS fraud_rate,
       fraud_rate / nullif(sum(fraud_count) OVER () / sum(txn_count) OVER (), 0) AS lift
FROM {{gold_curate}}
GROUP BY merchant_key
