SELECT account_number, count(*) AS txn_count, count(*) FILTER (upper(status) = 'DECLINED') AS declined_count,
       coalesce(sum(amount), 0) AS amount_sum, min(txn_time) AS first_seen, max(txn_time) AS last_seen
FROM posted_transactions
WHERE account_number IS NOT NULL
GROUP BY account_number
