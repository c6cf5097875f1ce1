-- Every raw row in its standard form. `place` ranks the versions of one id that have a usable time.
WITH tidied AS (
    SELECT account_number, txn_time AS raw_time, trim(txn_time, ' ') AS time_text,
           coalesce(round(try_cast(COLUMNS('balance|amount')::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
                    COLUMNS('balance|amount')),
           coalesce(trim(COLUMNS('_id|type|status|mode|category|channel|name|location|country|currency'), ' '), 'N/A')
    FROM raw_transactions
), standard AS (
    SELECT transaction_id, account_number, raw_time, opening_balance, amount, closing_balance,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{3}Z)')
                     AND time_text NOT LIKE '0000%'
                THEN try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%gZ']) END AS txn_time,
           upper(COLUMNS('status|transaction_mode|channel|country|currency')),
           if(COLUMNS('txn_type|merchant_name|txn_location') = 'N/A', 'N/A',
              array_to_string([upper(word[1]) || word[2:]
                               FOR word IN string_split(lower(COLUMNS('txn_type|merchant_name|txn_location')), ' ')],
                              ' ')),
           coalesce([known FOR known IN ['Groceries', 'Food', 'Travel', 'Fuel', 'Pharmacy', 'Digital', 'Entertainment',
                                         'Shopping', 'Electronics', 'Clothing', 'Salary', 'Bills',
                                         'Cash Withdrawal', 'N/A']
                     IF upper(known) = upper(category)][1], 'Other') AS category
    FROM tidied
)
SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY txn_time DESC, account_number DESC, txn_type DESC, opening_balance DESC, amount DESC, closing_balance DESC,
             status DESC, transaction_mode DESC, category DESC, channel DESC, merchant_name DESC, txn_location DESC,
             country DESC, currency DESC
) AS place
FROM standard
