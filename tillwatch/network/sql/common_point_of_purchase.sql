WITH victims AS (
    SELECT account_number, min(txn_time) AS fraud_time
    FROM posted_transactions JOIN fraud_reviews USING (transaction_id)
    WHERE confirmed_fraud
    GROUP BY account_number
)
SELECT lower(trim(merchant_name, ' ')) AS merchant_key,
       count(DISTINCT account_number)
           FILTER (txn_time >= fraud_time - INTERVAL 720 HOUR AND txn_time < fraud_time) AS victim_accounts,
       count(DISTINCT account_number) AS customer_accounts, victim_accounts / customer_accounts AS victim_share
FROM posted_transactions LEFT JOIN victims USING (account_number)
WHERE txn_type = 'Payment' AND upper(status) = 'COMPLETED' AND txn_time IS NOT NULL AND merchant_key NOT IN ('', 'n/a')
GROUP BY merchant_key
HAVING victim_accounts > 0
