WITH first_load AS (SELECT * FROM raw_transactions WHERE landed_at < TIMESTAMP '2024-12-01'),
earlier AS {{medallion_full_run: raw_transactions = first_load}},
later AS {{medallion_full_run}},
differing AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier))
SELECT year_month,
       count(*) FILTER (NOT is_later) AS rows_before, count(*) FILTER (NOT is_later AND is_fraud) AS fraud_before,
       count(*) FILTER (is_later) AS rows_after, count(*) FILTER (is_later AND is_fraud) AS fraud_after,
       year_month IN (SELECT year_month FROM differing) AS changed
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY year_month
