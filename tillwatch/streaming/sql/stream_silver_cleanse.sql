SELECT * FROM {{silver_cleanse}}
