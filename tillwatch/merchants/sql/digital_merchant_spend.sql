SELECT merchant_key, min_amount, count(transaction_id) AS payment_count,
       count(*) FILTER (amount BETWEEN 1 AND 15) AS small_count,
       coalesce(sum(amount) FILTER (amount BETWEEN 1 AND 15), 0) AS small_amount,
       count(*) FILTER (amount BETWEEN 1 AND 15 AND status = 'DECLINED') AS small_declined
FROM {{global_merchant_payments}}
WHERE upper(transaction_mode) = 'ONLINE' AND min_amount <= 15
GROUP BY ALL
