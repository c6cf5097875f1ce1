SELECT strftime(landed_at, '%Y_%m') AS delivery_month, column_name, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_rows, count(*) FILTER (regexp_full_match(text, ' *')) AS blank_rows,
       count(*) FILTER (NOT regexp_full_match(text, ' *') AND (text LIKE ' %' OR text LIKE '% ')) AS padded_rows,
       count(DISTINCT text) AS distinct_values, count(DISTINCT upper(trim(text, ' '))) AS distinct_cleaned,
       max(length(text))::INTEGER AS max_length
FROM raw_transactions
UNPIVOT INCLUDE NULLS (text FOR column_name IN (transaction_id, txn_time, txn_type, status, transaction_mode, category,
                                                channel, merchant_name, txn_location, country, currency))
GROUP BY ALL
