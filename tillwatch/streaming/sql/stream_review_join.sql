SELECT transaction_id, account_number, txn_time, amount, opened_on, confirmed_fraud,
       (opened_on - txn_time::DATE)::INTEGER AS days_to_review
FROM posted_transactions JOIN fraud_reviews USING (transaction_id)
WHERE days_to_review BETWEEN 0 AND 30
