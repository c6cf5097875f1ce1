WITH attempts AS (
    SELECT *, lower(trim(merchant_name, ' ')) AS merchant FROM posted_transactions WHERE merchant NOT IN ('', 'n/a')
)
SELECT DISTINCT ON (decline.transaction_id)
       decline.transaction_id AS decline_id, retry.transaction_id AS retry_id, account_number,
       decline.amount AS declined_amount, retry.amount AS retry_amount,
       (epoch_us(retry.txn_time) - epoch_us(decline.txn_time)) / 1e6 AS gap_seconds
FROM attempts AS decline JOIN attempts AS retry USING (account_number, merchant)
WHERE upper(decline.status) = 'DECLINED' AND upper(retry.status) = 'COMPLETED'
  AND retry.amount < decline.amount AND gap_seconds BETWEEN 0 AND 600
ORDER BY retry.txn_time, retry.transaction_id
