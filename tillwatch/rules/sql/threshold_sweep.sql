WITH timed AS (
    SELECT account_number, txn_type, upper(status) = 'DECLINED' AS declined, upper(country) <> 'UK' AS abroad,
           epoch(date_trunc('second', txn_time))::BIGINT AS sec, strftime(txn_time, '%Y_%m') AS year_month
    FROM posted_transactions
    WHERE txn_time IS NOT NULL
), counted AS (
    SELECT account_number, span_minutes,
           CASE WHEN declined THEN count(*) FILTER (declined) OVER span END AS repeated_declines,
           CASE WHEN abroad THEN count(*) FILTER (abroad) OVER span END AS foreign_burst,
           CASE WHEN txn_type <> 'Deposit' AND count(*) OVER span <= 7 THEN count(*) OVER span END AS high_velocity
    FROM (SELECT *, unnest([5, 10, 45, 120]) AS span_minutes FROM timed)
    WINDOW span AS (PARTITION BY account_number, year_month, span_minutes
                    ORDER BY sec RANGE span_minutes * 60 PRECEDING)
), reached AS (
    FROM counted UNPIVOT (reached FOR rule_name IN (repeated_declines, foreign_burst, high_velocity))
), settings AS (
    SELECT *, unnest([2, 3, 4, 5]) AS min_count
    FROM (SELECT *, unnest([5, 10, 45, 120]) AS span_minutes
          FROM (SELECT unnest(['repeated_declines', 'foreign_burst', 'high_velocity']) AS rule_name))
)
SELECT rule_name, span_minutes, min_count, count(*) FILTER (reached >= min_count) AS alert_rows,
       count(DISTINCT account_number) FILTER (reached >= min_count) AS alert_accounts,
       alert_rows / (SELECT nullif(count(*), 0) FROM timed) AS alert_rate
FROM settings LEFT JOIN reached USING (rule_name, span_minutes)
GROUP BY rule_name, span_minutes, min_count
