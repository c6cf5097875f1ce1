WITH reckoned AS (
    SELECT *, opening_balance::DECIMAL(18, 2) + amount::DECIMAL(18, 2) * CASE
               WHEN upper(status) IS DISTINCT FROM 'COMPLETED' THEN 0
               WHEN txn_type = 'Deposit' THEN 1
               WHEN amount <= opening_balance THEN -1
               ELSE 0 END AS expected
    FROM posted_transactions
)
SELECT transaction_id, account_number, opening_balance, amount, closing_balance, expected::DOUBLE AS expected_closing,
       (closing_balance::DECIMAL(18, 2) - expected)::DOUBLE AS difference
FROM reckoned
WHERE difference <> 0
