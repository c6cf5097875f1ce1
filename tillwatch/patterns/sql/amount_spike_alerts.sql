WITH spending AS (
    SELECT *, round(amount * 100)::BIGINT AS cents, count(*) OVER baseline AS baseline_count,
           sum(cents) OVER baseline AS baseline_cents
    FROM posted_transactions
    WHERE account_number IS NOT NULL AND txn_time IS NOT NULL AND amount > 0
      AND txn_type IN ('Payment', 'Withdrawal', 'Transfer')
    WINDOW baseline AS (PARTITION BY account_number ORDER BY txn_time::DATE
                        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT transaction_id, account_number, amount, baseline_count,
       baseline_cents / baseline_count / 100 AS baseline_mean, amount / baseline_mean AS spike_ratio
FROM spending
WHERE baseline_count >= 5 AND cents * baseline_count > 5 * baseline_cents
