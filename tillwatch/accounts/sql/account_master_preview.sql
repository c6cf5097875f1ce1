SELECT * FROM {{account_master_build}} ORDER BY account_number LIMIT 10
