WITH labels AS (
    SELECT year_month, amount, unnest(['fraud', 'monitor']) AS label_kind, unnest([fraud_type, monitor_type]) AS given
    FROM {{gold_curate}}
), counted AS (
    SELECT coalesce(year_month, 'ALL') AS period, label_kind, if(given = '', 'none', given) AS label_name,
           count(*) AS row_count, coalesce(sum(amount), 0) AS amount_sum
    FROM labels
    GROUP BY label_kind, given, ROLLUP (year_month)
)
SELECT period AS year_month, label_kind, label_name, row_count,
       (sum(row_count) OVER (PARTITION BY period, label_kind))::BIGINT AS period_rows,
       row_count / period_rows AS rate, amount_sum
FROM counted
