SELECT merchant_key, max_amount, count(transaction_id) AS payment_count, count(*) FILTER (amount >= 500) AS large_count,
       coalesce(sum(amount) FILTER (amount >= 500), 0) AS large_amount,
       count(*) FILTER (amount >= 500 AND status = 'DECLINED') AS large_declined
FROM {{global_merchant_payments}}
WHERE max_amount >= 500
GROUP BY ALL
