WITH periods AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, txn_time) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS period_start,
           coalesce(upper(channel), 'N/A') AS channel, upper(status) AS status
    FROM posted_transactions
    WHERE txn_time IS NOT NULL
)
SELECT period_start, channel, count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
       declined_count / txn_count AS decline_rate
FROM periods
GROUP BY period_start, channel
