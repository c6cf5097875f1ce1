SELECT account_number, usage_weight, usage_weight / sum(usage_weight) OVER () AS usage_share,
       count(transaction_id) AS txn_count, txn_count / nullif(sum(txn_count) OVER (), 0) AS observed_share
FROM account_pool LEFT JOIN posted_transactions USING (account_number)
GROUP BY account_number, usage_weight
