WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY year_month, account_number, fraud_type) AS of_type
    FROM {{gold_curate}}
    WHERE account_number IS NOT NULL
), ranked AS (
    SELECT year_month, account_number, count(*) FILTER (is_fraud) AS fraud_count,
           count(*) FILTER (need_monitor) AS monitor_count, coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
           first(fraud_type ORDER BY of_type DESC, fraud_type) FILTER (is_fraud) AS main_fraud_type,
           row_number() OVER (PARTITION BY year_month
                              ORDER BY fraud_count DESC, monitor_count DESC, account_number) AS risk_rank
    FROM labelled
    GROUP BY year_month, account_number
    HAVING fraud_count > 0
)
SELECT now.year_month, now.risk_rank, now.* EXCLUDE (year_month, risk_rank), earlier.risk_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.account_number = now.account_number
      AND strptime(earlier.year_month, '%Y_%m') + INTERVAL 1 MONTH = strptime(now.year_month, '%Y_%m')
WHERE now.risk_rank <= 20
