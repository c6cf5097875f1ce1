WITH placed AS (FROM {{gold_curate}} WHERE account_number IS NOT NULL),
counted AS (
    SELECT *, 'repeated_declines' AS rule_name, INTERVAL 10 MINUTE AS span, 3 AS min_rows
    FROM placed WHERE status = 'DECLINED'
    UNION ALL
    SELECT *, 'foreign_burst', INTERVAL 45 MINUTE, 2 FROM placed WHERE country <> 'UK'
), bursts AS (
    SELECT member.transaction_id, rule_name
    FROM counted AS opener JOIN counted AS member USING (account_number, rule_name)
    WHERE member.txn_time BETWEEN opener.txn_time AND opener.txn_time + opener.span
    QUALIFY count(*) OVER (PARTITION BY opener.transaction_id, rule_name) >= opener.min_rows
), members AS (
    FROM bursts
    UNION SELECT transaction_id, 'high_amount' FROM placed WHERE txn_type = 'Payment' AND amount >= 500
    UNION SELECT transaction_id, 'international_decline' FROM placed WHERE status = 'DECLINED' AND country <> 'UK'
    UNION SELECT foreign_id, 'impossible_travel' FROM {{impossible_travel_legs}}
    UNION SELECT unnest([decline_id, retry_id]), 'back_to_back' FROM {{decline_retry_pairs}}
    UNION SELECT transaction_id, 'night_high' FROM placed
          WHERE txn_type = 'Payment' AND hour(txn_time) <= 3 AND amount >= 200
    UNION SELECT transaction_id, 'high_velocity' FROM {{card_testing_bursts}}
)
SELECT rule_name, count(transaction_id) AS pattern_rows,
       count(*) FILTER (rule_name IN (fraud_type, monitor_type)) AS own_label_rows,
       count(*) FILTER (is_fraud OR need_monitor) - own_label_rows AS other_label_rows,
       count(*) FILTER (NOT (is_fraud OR need_monitor)) AS missed_rows,
       coalesce(sum(amount) FILTER (NOT (is_fraud OR need_monitor)), 0) AS missed_amount,
       1 - missed_rows / nullif(pattern_rows, 0) AS coverage
FROM members JOIN placed USING (transaction_id)
RIGHT JOIN (
    SELECT unnest(['repeated_declines', 'foreign_burst', 'high_amount', 'international_decline', 'impossible_travel',
                   'back_to_back', 'night_high', 'high_velocity']) AS rule_name
) USING (rule_name)
GROUP BY rule_name
