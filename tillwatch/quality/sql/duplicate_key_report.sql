SELECT *, version_count > 1 AS is_conflict
FROM (
    SELECT 'raw_transactions' AS source_table, trim(transaction_id, ' ') AS key_value, count(*) AS row_count,
           count(DISTINCT row(*COLUMNS(* EXCLUDE (transaction_id, landed_at)))) AS version_count
    FROM raw_transactions GROUP BY key_value
    UNION ALL
    SELECT 'account_intake', account_number::VARCHAR, count(*),
           count(DISTINCT row(current_balance, usage_weight, home_city))
    FROM account_intake GROUP BY account_number
)
WHERE key_value IS NOT NULL AND row_count > 1
