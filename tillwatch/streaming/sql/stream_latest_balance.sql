SELECT DISTINCT ON (account_number)
       account_number, transaction_id AS last_id, txn_time AS last_time, closing_balance AS balance,
       upper(country) AS last_country, count(*) OVER (PARTITION BY account_number) AS txn_count
FROM posted_transactions
WHERE account_number IS NOT NULL AND txn_time IS NOT NULL AND closing_balance IS NOT NULL
ORDER BY txn_time DESC, transaction_id DESC
