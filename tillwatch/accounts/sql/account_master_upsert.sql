WITH newest AS (
    SELECT DISTINCT ON (account_number) *
    FROM account_intake
    WHERE account_number IS NOT NULL AND current_balance BETWEEN 200 AND 5000
    ORDER BY intake_id DESC
)
SELECT account_number, coalesce(newest.current_balance, pool.current_balance) AS current_balance,
       coalesce(newest.usage_weight, pool.usage_weight, 1) AS usage_weight,
       coalesce(newest.home_city, pool.home_city) AS home_city,
       CASE WHEN pool.account_number IS NULL THEN 'inserted'
            WHEN newest.current_balance <> pool.current_balance OR newest.usage_weight <> pool.usage_weight
                 OR coalesce(newest.home_city, pool.home_city) IS DISTINCT FROM pool.home_city THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM account_pool AS pool FULL JOIN newest USING (account_number)
