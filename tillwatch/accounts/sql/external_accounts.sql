SELECT * FROM {{account_totals}} ANTI JOIN account_pool USING (account_number)
