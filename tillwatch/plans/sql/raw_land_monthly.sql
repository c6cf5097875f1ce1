SELECT strftime(landed_at, '%Y_%m') AS delivery_month, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_ids, coalesce(sum(amount), 0) AS amount_sum,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM raw_transactions
GROUP BY ALL
