WITH features AS (
    SELECT strftime(txn_time, '%Y_%m') AS seen_in,
           upper(trim(COLUMNS('^(txn_type|status|transaction_mode|category|channel|merchant_name|country)$'), ' ')),
           hour(txn_time)::VARCHAR AS hour,
           ((amount >= 15)::INT + (amount >= 200)::INT + (amount >= 500)::INT + (amount >= 1000)::INT
               + (amount >= 2000)::INT)::VARCHAR AS amount_band
    FROM posted_transactions WHERE txn_time IS NOT NULL
), described AS (
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (
        txn_type, status, transaction_mode, category, channel, merchant_name, country, hour, amount_band
    ))
), sides AS (
    SELECT year_month, feature, value,
           count(*) FILTER (seen_in = year_month) AS in_month, count(*) FILTER (seen_in < year_month) AS earlier
    FROM described JOIN (SELECT DISTINCT seen_in AS year_month FROM features) ON seen_in <= year_month
    GROUP BY ALL
), shares AS (
    SELECT *, (in_month + 0.5::DOUBLE) / (sum(in_month) OVER side + count(*) OVER side / 2) AS p,
           (earlier + 0.5::DOUBLE) / (sum(earlier) OVER side + count(*) OVER side / 2) AS q
    FROM sides WINDOW side AS (PARTITION BY year_month, feature)
)
SELECT year_month, feature, sum(in_month)::BIGINT AS month_rows, sum(earlier)::BIGINT AS baseline_rows,
       count(*) AS value_count, count(*) FILTER (earlier = 0) AS new_values, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
HAVING baseline_rows > 0
