SELECT txn_time::DATE AS txn_date,
       count(*) FILTER (NOT is_late) AS on_time_rows, coalesce(sum(amount) FILTER (NOT is_late), 0) AS on_time_amount,
       count(*) FILTER (is_late) AS late_rows, coalesce(sum(amount) FILTER (is_late), 0) AS late_amount
FROM (SELECT *, landed_at > txn_time + INTERVAL 48 HOUR AS is_late FROM posted_transactions)
WHERE txn_time IS NOT NULL
GROUP BY txn_date
