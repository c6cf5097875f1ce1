WITH abroad AS (
    SELECT *, txn_time > lag(txn_time) OVER (PARTITION BY account_number ORDER BY txn_time)
                         + INTERVAL 45 MINUTE AS after_pause
    FROM posted_transactions
    WHERE upper(country) <> 'UK' AND account_number IS NOT NULL AND txn_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_number ORDER BY txn_time) AS session_no
    FROM abroad
)
SELECT account_number, min(txn_time) AS first_time, max(txn_time) AS last_time, count(*) AS txn_count,
       count(*) FILTER (upper(status) = 'DECLINED') AS declined_count, count(DISTINCT upper(country)) AS country_count,
       coalesce(sum(amount), 0) AS amount_sum
FROM numbered
GROUP BY account_number, session_no
