SELECT transaction_id, account_number, amount, least(greatest(amount, 50), 2000) AS broken_limit,
       round(amount - broken_limit, 2) AS difference
FROM posted_transactions
WHERE txn_type = 'Transfer' AND amount NOT BETWEEN 50 AND 2000
