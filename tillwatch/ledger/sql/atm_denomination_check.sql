SELECT transaction_id, account_number, merchant_name, amount,
       list_min([[round(abs(offered - amount), 2), offered]
                 FOR offered IN [10, 20, 30, 40, 50, 60, 80, 100, 150, 200, 250, 300]])[2] AS nearest_amount
FROM posted_transactions
WHERE txn_type = 'Withdrawal' AND amount <> nearest_amount
