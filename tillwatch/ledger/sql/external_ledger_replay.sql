WITH RECURSIVE steps AS MATERIALIZED (
    SELECT transaction_id, account_number, strftime(txn_time, '%Y_%m') AS year_month, txn_type,
           round(amount * 100)::BIGINT AS cents,
           first_value(round(opening_balance * 100)::BIGINT IGNORE NULLS) OVER (
               PARTITION BY account_number, year_month ORDER BY txn_time, transaction_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
           ) AS opening,
           row_number() OVER (PARTITION BY account_number, year_month ORDER BY txn_time, transaction_id) AS step
    FROM posted_transactions ANTI JOIN account_pool USING (account_number)
    WHERE txn_time IS NOT NULL AND amount IS NOT NULL AND account_number IS NOT NULL
), balances AS (
    SELECT account_number, year_month, step, opening AS balance FROM steps WHERE step = 1
    UNION ALL
    SELECT account_number, year_month, step + 1,
           balance + CASE WHEN txn_type = 'Deposit' THEN cents WHEN cents <= balance THEN -cents ELSE 0 END
    FROM balances JOIN steps USING (account_number, year_month, step)
), moves AS (
    SELECT *, lead(balance) OVER (PARTITION BY account_number, year_month ORDER BY step) AS next_balance FROM balances
)
SELECT transaction_id, account_number, year_month, balance / 100 AS balance_before,
       if(balance IS NULL, NULL, if(txn_type = 'Deposit' OR cents <= balance, 'COMPLETED', 'DECLINED')) AS replay_status,
       next_balance / 100 AS balance_after
FROM steps JOIN moves USING (account_number, year_month, step)
