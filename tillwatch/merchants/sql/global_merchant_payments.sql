-- Each merchant of the global pool with its payments, or with nulls if it has none.
SELECT merchant_key, min_amount, max_amount, rule.transaction_mode, transaction_id, amount, upper(status) AS status
FROM (SELECT DISTINCT ON (merchant_key) *, lower(trim(merchant_name, ' ')) AS merchant_key
      FROM merchant_rules WHERE merchant_pool = 'global' ORDER BY rule_id DESC) AS rule
LEFT JOIN posted_transactions AS payment
    ON merchant_key = lower(trim(payment.merchant_name, ' ')) AND txn_type = 'Payment'
