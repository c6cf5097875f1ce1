SELECT strftime(txn_time, '%Y_%m') AS year_month, count(*) AS row_count,
       count(*) FILTER (landed_at <= txn_time + INTERVAL 1 HOUR) AS within_hour,
       count(*) FILTER (landed_at <= txn_time + INTERVAL 1 DAY) AS within_day,
       count(*) FILTER (landed_at <= txn_time + INTERVAL 7 DAY) AS within_week,
       count(*) FILTER (landed_at::DATE > last_day(txn_time)) AS after_month_end,
       greatest(max(landed_at::DATE - last_day(txn_time)), 0)::INT AS days_to_complete
FROM posted_transactions
WHERE txn_time IS NOT NULL
GROUP BY year_month
