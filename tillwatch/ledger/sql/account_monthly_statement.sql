WITH months AS (
    SELECT account_number, strftime(txn_time, '%Y_%m') AS year_month,
           first(opening_balance ORDER BY txn_time, transaction_id) AS opening_balance,
           last(closing_balance ORDER BY txn_time, transaction_id) AS closing_balance,
           coalesce(sum(amount) FILTER (upper(status) = 'COMPLETED' AND txn_type = 'Deposit'), 0) AS money_in,
           coalesce(sum(amount) FILTER (upper(status) = 'COMPLETED' AND txn_type IS DISTINCT FROM 'Deposit'), 0)
               AS money_out,
           count(*) AS txn_count, count(*) FILTER (upper(status) = 'DECLINED') AS declined_count
    FROM posted_transactions
    WHERE account_number IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY account_number, year_month
)
SELECT *, round(closing_balance - opening_balance - money_in + money_out, 2) AS unexplained FROM months
