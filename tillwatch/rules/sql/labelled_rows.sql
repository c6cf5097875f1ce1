-- Every posted row with a time, with its context, one column per rule and its labels: once as the rules see it
-- within its month, and once, marked `continuous`, over its account's whole history.
WITH timed AS (
    SELECT * REPLACE (upper(status) AS status, upper(country) AS country),
           epoch(date_trunc('second', txn_time))::BIGINT AS sec, strftime(txn_time, '%Y_%m') AS month_key,
           unnest([false, true]) AS continuous
    FROM posted_transactions
    WHERE txn_time IS NOT NULL
), context AS (
    SELECT *, lag(txn_time) OVER history AS prev_time, lag(status) OVER history AS prev_status,
           lag(country) OVER history AS prev_country, sec - lag(sec) OVER history AS prev_gap,
           lead(txn_time) OVER history AS next_time, lead(status) OVER history AS next_status,
           lead(sec) OVER history - sec AS next_gap,
           count(*) FILTER (status = 'DECLINED') OVER (by_second RANGE 600 PRECEDING) AS declines_10min,
           count(*) FILTER (country <> 'UK') OVER (by_second RANGE 2700 PRECEDING) AS foreign_45min,
           count(*) OVER (by_second RANGE 300 PRECEDING) AS txns_5min
    FROM timed
    WINDOW history AS (PARTITION BY account_number, if(continuous, NULL, month_key) ORDER BY txn_time, transaction_id),
           by_second AS (PARTITION BY account_number, if(continuous, NULL, month_key) ORDER BY sec)
), matched AS (
    SELECT *, (status = 'DECLINED' AND declines_10min >= 3) IS TRUE AS repeated_declines,
           (country <> 'UK' AND foreign_45min >= 2) IS TRUE AS foreign_burst,
           (amount >= 2000) IS TRUE AS high_amount,
           (country <> 'UK' AND status = 'DECLINED') IS TRUE AS international_decline,
           (country <> 'UK' AND prev_country = 'UK' AND prev_gap <= 1800) IS TRUE AS impossible_travel,
           (status = 'DECLINED' AND next_status = 'COMPLETED' AND next_gap <= 600
            OR status = 'COMPLETED' AND prev_status = 'DECLINED' AND prev_gap <= 600) IS TRUE AS back_to_back,
           (hour(txn_time) <= 5 AND amount >= 1000) IS TRUE AS night_high,
           (txns_5min BETWEEN 4 AND 7 AND txn_type <> 'Deposit') IS TRUE AS high_velocity,
           repeated_declines OR foreign_burst OR high_amount OR international_decline OR impossible_travel AS is_fraud,
           (country <> 'UK' AND NOT is_fraud) IS TRUE AS foreign_activity
    FROM context
)
SELECT *,
       CASE WHEN repeated_declines THEN 'repeated_declines' WHEN foreign_burst THEN 'foreign_burst'
            WHEN high_amount THEN 'high_amount' WHEN international_decline THEN 'international_decline'
            WHEN impossible_travel THEN 'impossible_travel' ELSE '' END AS fraud_type,
       CASE WHEN back_to_back THEN 'back_to_back' WHEN night_high THEN 'night_high'
            WHEN high_velocity THEN 'high_velocity' WHEN impossible_travel THEN 'impossible_travel'
            WHEN foreign_activity THEN 'foreign_activity' ELSE '' END AS monitor_type,
       monitor_type <> '' AS need_monitor
FROM matched
