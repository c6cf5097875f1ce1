WITH cleansed AS {{silver_cleanse}}
SELECT * FROM {{gold_curate: posted_transactions = cleansed}}
