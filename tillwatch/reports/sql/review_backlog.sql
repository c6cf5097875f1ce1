SELECT year_month, fraud_type, count(*) AS alert_count,
       count(*) FILTER (confirmed_fraud) AS confirmed_count, count(*) FILTER (NOT confirmed_fraud) AS cleared_count,
       count(*) FILTER (opened_on IS NOT NULL AND confirmed_fraud IS NULL) AS open_count,
       count(*) FILTER (opened_on IS NULL) AS unreviewed_count,
       coalesce(sum(amount) FILTER (confirmed_fraud IS NULL), 0) AS undecided_amount
FROM {{gold_curate}} LEFT JOIN fraud_reviews USING (transaction_id)
WHERE is_fraud
GROUP BY ALL
