SELECT year_month, fraud_type, monitor_type, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_ids, coalesce(sum(amount), 0) AS amount_sum
FROM {{gold_curate}}
GROUP BY ALL
