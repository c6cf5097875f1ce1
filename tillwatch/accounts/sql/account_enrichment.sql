SELECT transaction_id, account_number, txn_time, amount, account_pool.account_number IS NOT NULL AS is_known,
       current_balance, usage_weight, home_city
FROM posted_transactions LEFT JOIN account_pool USING (account_number)
