SELECT DISTINCT ON (merchant_key)
       lower(trim(merchant_name, ' ')) AS merchant_key, rule_id, merchant_pool, min_amount, max_amount,
       trim(category, ' ') AS category, channel, transaction_mode,
       count(*) OVER (PARTITION BY merchant_key) - 1 AS overridden_rows
FROM merchant_rules
WHERE merchant_pool IN ('global', 'intl')
ORDER BY merchant_pool = 'global', rule_id DESC
