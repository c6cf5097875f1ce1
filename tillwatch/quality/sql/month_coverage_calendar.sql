WITH calendar AS (
    SELECT unnest(generate_series(make_date(min(year(txn_time)), 1, 1), make_date(max(year(txn_time)), 12, 1),
                                  INTERVAL 1 MONTH))::DATE AS first_date
    FROM posted_transactions
)
SELECT strftime(first_date, '%Y_%m') AS year_month, first_date, last_day(first_date) AS last_date,
       day(last_date)::INTEGER AS day_count, count(txn_time) AS row_count,
       count(DISTINCT txn_time::DATE)::INTEGER AS active_days, day_count - active_days AS empty_days
FROM calendar LEFT JOIN posted_transactions ON date_trunc('month', txn_time) = first_date
GROUP BY first_date
