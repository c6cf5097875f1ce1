SELECT account_number, lower(trim(merchant_name, ' ')) AS merchant_key, txn_time::DATE AS txn_date,
       count(*) AS part_count, sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_sum, max(amount) AS largest_part
FROM posted_transactions
WHERE account_number IS NOT NULL AND txn_time IS NOT NULL AND merchant_key NOT IN ('', 'n/a')
      AND txn_type = 'Payment' AND upper(status) = 'COMPLETED'
      AND amount > 0 AND amount < 2000
GROUP BY ALL
HAVING amount_sum >= 2000
