WITH placed AS (
    SELECT txn_time, amount, upper(trim(COLUMNS('country|txn_location|home_city'), ' '))
    FROM posted_transactions LEFT JOIN account_pool USING (account_number)
    WHERE txn_time IS NOT NULL
)
SELECT strftime(txn_time, '%Y_%m') AS year_month,
       CASE WHEN country <> 'UK' THEN 'FOREIGN'
            WHEN country = 'UK' AND txn_location NOT IN ('', 'N/A') AND home_city NOT IN ('', 'N/A')
            THEN if(txn_location = home_city, 'HOME', 'OTHER_UK')
            ELSE 'UNKNOWN' END AS spend_class,
       count(*) AS txn_count, coalesce(sum(amount), 0) AS amount_sum,
       txn_count / sum(txn_count) OVER (PARTITION BY year_month) AS txn_share
FROM placed
GROUP BY year_month, spend_class
