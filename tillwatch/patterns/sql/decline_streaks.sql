WITH history AS (
    SELECT *, (upper(status) = 'DECLINED') IS TRUE AS declined,
           count(*) FILTER (NOT declined) OVER in_order AS streak_no, row_number() OVER in_order AS place,
           lead(transaction_id) OVER in_order AS following_id, lead(upper(status)) OVER in_order AS following_status
    FROM posted_transactions
    WHERE account_number IS NOT NULL AND txn_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_number ORDER BY txn_time, transaction_id)
)
SELECT first(transaction_id ORDER BY place) AS first_id, account_number, min(txn_time) AS first_time,
       max(txn_time) AS last_time, count(*) AS decline_count, coalesce(sum(amount), 0) AS amount_sum,
       last(following_id ORDER BY place) AS next_id, last(following_status ORDER BY place) AS next_status
FROM history
WHERE declined
GROUP BY account_number, streak_no
HAVING count(*) >= 3
