WITH merchant_modes AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, rule.transaction_mode AS merchant_mode
    FROM posted_transactions AS payment
    JOIN merchant_rules AS rule
      ON lower(trim(payment.merchant_name, ' ')) = lower(trim(rule.merchant_name, ' '))
     AND merchant_pool IN ('global', if(upper(trim(country, ' ')) = 'UK', 'uk', 'intl'))
    WHERE txn_type = 'Payment'
    ORDER BY merchant_pool = 'global', rule_id DESC
), checks AS (
    SELECT transaction_id, 'category' AS attribute, txn_type, category AS found_value,
           CASE txn_type WHEN 'Withdrawal' THEN 'CASH WITHDRAWAL' WHEN 'Transfer' THEN 'BILLS' END AS expected_value
    FROM posted_transactions
    UNION ALL
    SELECT transaction_id, 'channel', txn_type, channel,
           CASE txn_type WHEN 'Withdrawal' THEN 'ATM' WHEN 'Transfer' THEN 'WEB' END
    FROM posted_transactions
    UNION ALL
    SELECT transaction_id, 'transaction_mode', txn_type, transaction_mode,
           CASE txn_type WHEN 'Withdrawal' THEN 'CASH' WHEN 'Transfer' THEN 'ONLINE'
                         ELSE upper(trim(merchant_mode, ' ')) END
    FROM posted_transactions LEFT JOIN merchant_modes USING (transaction_id)
    UNION ALL
    SELECT transaction_id, 'txn_location', txn_type, txn_location, 'N/A'
    FROM posted_transactions WHERE upper(trim(country, ' ')) <> 'UK'
)
FROM checks WHERE upper(trim(found_value, ' ')) NOT IN ('', 'N/A', expected_value)
