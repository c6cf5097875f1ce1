WITH split AS (
    SELECT file_path, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM raw_csv_lines
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.csv') AND line_no <> 1
), unquoted AS (
    SELECT file_path,
           [nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '') FOR text IN written] AS field
    FROM split
    WHERE len(written) = 15
), numbers AS (
    SELECT *, [if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN field] AS money
    FROM unquoted
)
SELECT file_path, field[1] AS transaction_id,
       if(regexp_full_match(field[2], ' *[+-]?\d+ *'), try_cast(field[2] AS BIGINT), NULL) AS account_number,
       field[3] AS txn_time, field[4] AS txn_type, money[5] AS opening_balance, money[6] AS amount,
       money[7] AS closing_balance, field[8] AS status, field[9] AS transaction_mode, field[10] AS category,
       field[11] AS channel, field[12] AS merchant_name, field[13] AS txn_location, field[14] AS country,
       field[15] AS currency
FROM numbers
