SELECT strftime(txn_time, '%Y_%m') AS year_month,
       CASE WHEN hour(txn_time) <= 3 THEN 'NIGHT' WHEN hour(txn_time) <= 6 THEN 'OFF' ELSE 'DAY' END AS time_band,
       count(*) AS txn_count, count(*) FILTER (upper(status) = 'DECLINED') AS declined_count,
       coalesce(sum(amount), 0) AS amount_sum, txn_count / sum(txn_count) OVER (PARTITION BY year_month) AS txn_share
FROM posted_transactions
WHERE txn_time IS NOT NULL
GROUP BY year_month, time_band
