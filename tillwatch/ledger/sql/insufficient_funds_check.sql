SELECT transaction_id, account_number, txn_type, opening_balance, amount, upper(status) AS status,
       CASE WHEN amount <= opening_balance OR txn_type = 'Payment' AND upper(country) <> 'UK' THEN 'COMPLETED'
            ELSE 'DECLINED' END AS expected_status
FROM posted_transactions
WHERE txn_type IN ('Payment', 'Withdrawal', 'Transfer') AND amount IS NOT NULL AND opening_balance IS NOT NULL
  AND upper(status) IS DISTINCT FROM expected_status
