WITH judged AS (SELECT * FROM {{gold_curate}} JOIN fraud_reviews USING (transaction_id)), hits AS (
    SELECT rule_name, confirmed_fraud FROM {{rule_hits}} JOIN fraud_reviews USING (transaction_id)
    UNION ALL SELECT 'any_fraud', confirmed_fraud FROM judged WHERE is_fraud
), counted AS (
    SELECT rule_name, count(*) FILTER (confirmed_fraud) AS true_positives,
           count(*) FILTER (NOT confirmed_fraud) AS false_positives,
           (SELECT count(*) FROM judged WHERE confirmed_fraud) AS confirmed
    FROM ({{rule_names}} UNION ALL SELECT 'any_fraud') LEFT JOIN hits USING (rule_name)
    GROUP BY rule_name
)
SELECT * EXCLUDE (confirmed), confirmed - true_positives AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS hit_precision,
       true_positives / nullif(confirmed, 0) AS hit_recall
FROM counted
