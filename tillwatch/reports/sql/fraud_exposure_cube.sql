SELECT grouping(year_month, country, channel)::INTEGER AS total_level, coalesce(year_month, 'ALL') AS year_month,
       coalesce(country, 'ALL') AS country, coalesce(channel, 'ALL') AS channel,
       count(*) AS txn_count, count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (need_monitor) AS monitor_count,
       count(DISTINCT account_number) FILTER (is_fraud) AS fraud_accounts,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount
FROM (SELECT * REPLACE (coalesce(country, 'N/A') AS country, coalesce(upper(channel), 'N/A') AS channel)
      FROM {{gold_curate}})
GROUP BY CUBE (year_month, country, channel)
HAVING count(*) > 0
