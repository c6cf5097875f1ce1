SELECT DISTINCT ON (away.transaction_id)
       away.transaction_id AS foreign_id, home.transaction_id AS home_id, account_number,
       upper(away.country) AS foreign_country, home.txn_location AS home_location,
       (epoch_us(away.txn_time) - epoch_us(home.txn_time)) / 1e6 AS gap_seconds
FROM posted_transactions AS away JOIN posted_transactions AS home USING (account_number)
WHERE upper(away.country) <> 'UK' AND upper(home.country) = 'UK' AND gap_seconds BETWEEN 0 AND 1800
ORDER BY home.txn_time DESC, home.transaction_id DESC
