SELECT coalesce(strftime(txn_time, '%Y_%m'), 'unknown') AS year_month, count(*) AS raw_rows,
       count(*) FILTER (txn_time IS NULL) AS bad_time_rows, count(txn_time) FILTER (place > 1) AS duplicate_rows,
       count(txn_time) FILTER (place = 1) AS silver_rows, silver_rows AS gold_rows,
       coalesce(sum(amount), 0) AS raw_amount,
       coalesce(sum(amount) FILTER (txn_time IS NOT NULL AND place = 1), 0) AS gold_amount
FROM {{standardised_rows}}
GROUP BY year_month
