SELECT DISTINCT intake_id, violation, account_number, current_balance, usage_weight
FROM (SELECT *, account_number IS NULL AS missing_account, current_balance IS NULL AS missing_balance,
             current_balance < 200 AS balance_low, current_balance > 5000 AS balance_high,
             usage_weight NOT BETWEEN 1 AND 3 AND usage_weight NOT BETWEEN 5 AND 10 AS weight_out_of_band
      FROM account_intake)
UNPIVOT (is_broken FOR violation IN (missing_account, missing_balance, balance_low, balance_high, weight_out_of_band))
WHERE is_broken
