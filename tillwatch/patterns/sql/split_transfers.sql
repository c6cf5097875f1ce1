SELECT account_number, payee_account, txn_time::DATE AS txn_date,
       count(*) AS part_count, sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_sum, max(amount) AS largest_part
FROM (SELECT DISTINCT * FROM payee_transfers)
WHERE account_number <> payee_account AND txn_time IS NOT NULL AND upper(status) = 'COMPLETED'
      AND amount > 0 AND amount < 2000
GROUP BY ALL
HAVING amount_sum >= 2000
