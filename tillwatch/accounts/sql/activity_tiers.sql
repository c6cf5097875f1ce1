SELECT if(usage_weight >= 5, 'heavy', 'light') AS tier, count(*) AS account_count, avg(current_balance) AS mean_balance,
       coalesce(sum(txn_count), 0)::BIGINT AS txn_count, coalesce(sum(amount_sum), 0) AS amount_sum,
       median(coalesce(txn_count, 0)) AS median_txns
FROM account_pool LEFT JOIN {{account_totals}} USING (account_number)
GROUP BY tier
