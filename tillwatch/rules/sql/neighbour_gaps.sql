SELECT transaction_id, account_number, month_key AS year_month,
       prev_time, prev_status, prev_country, prev_gap / 60 AS prev_gap_minutes,
       next_time, next_status, next_gap / 60 AS next_gap_minutes
FROM {{labelled_rows}}
WHERE NOT continuous
