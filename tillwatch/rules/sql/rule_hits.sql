SELECT transaction_id, rule_name, account_number,
       CASE rule_name
           WHEN 'repeated_declines' THEN declines_10min
           WHEN 'foreign_burst' THEN foreign_45min
           WHEN 'high_velocity' THEN txns_5min
           WHEN 'high_amount' THEN amount
           WHEN 'night_high' THEN amount
           WHEN 'impossible_travel' THEN prev_gap
           WHEN 'back_to_back' THEN if(status = 'DECLINED', next_gap, prev_gap)
       END AS evidence,
       rule_name IN (fraud_type, monitor_type) AS is_label
FROM {{labelled_rows}}
UNPIVOT (is_hit FOR rule_name IN (repeated_declines, foreign_burst, high_amount, international_decline,
                                  impossible_travel, back_to_back, night_high, high_velocity, foreign_activity))
WHERE is_hit AND NOT continuous
