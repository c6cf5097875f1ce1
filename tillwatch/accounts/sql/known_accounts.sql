SELECT * FROM {{account_totals}} SEMI JOIN account_pool USING (account_number)
