SELECT DISTINCT ON (account_number)
       account_number, current_balance, coalesce(usage_weight, 1) AS usage_weight, home_city
FROM account_intake
WHERE account_number IS NOT NULL AND current_balance BETWEEN 200 AND 5000
ORDER BY intake_id
