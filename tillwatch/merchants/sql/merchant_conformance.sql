WITH checked AS (
    SELECT DISTINCT ON (transaction_id)
           transaction_id, rule_id, payment.merchant_name, amount, rule_id IS NULL AS unknown_merchant,
           amount < min_amount AS amount_low, amount > max_amount AS amount_high,
           lower(trim(payment.category, ' ')) NOT IN ('n/a', lower(trim(rule.category, ' '))) AS category_mismatch,
           lower(trim(payment.channel, ' ')) NOT IN ('n/a', lower(trim(rule.channel, ' '))) AS channel_mismatch
    FROM posted_transactions AS payment
    LEFT JOIN merchant_rules AS rule
           ON lower(trim(payment.merchant_name, ' ')) = lower(trim(rule.merchant_name, ' '))
          AND merchant_pool IN ('global', if(upper(trim(country, ' ')) = 'UK', 'uk', 'intl'))
    WHERE txn_type = 'Payment'
    ORDER BY merchant_pool = 'global', rule_id DESC
)
SELECT transaction_id, violation, rule_id, merchant_name, amount
FROM checked
UNPIVOT (is_broken FOR violation IN (unknown_merchant, amount_low, amount_high, category_mismatch, channel_mismatch))
WHERE is_broken
