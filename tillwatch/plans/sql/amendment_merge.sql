WITH newest AS (SELECT DISTINCT ON (transaction_id) * FROM amended_transactions ORDER BY amendment_id DESC)
SELECT * EXCLUDE (landed_at), 'posted' AS origin, NULL::BIGINT AS amendment_id
FROM posted_transactions ANTI JOIN newest USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (amendment_id, is_void, landed_at),
       if(transaction_id IN (SELECT transaction_id FROM posted_transactions), 'updated', 'inserted'), amendment_id
FROM newest
WHERE NOT is_void
