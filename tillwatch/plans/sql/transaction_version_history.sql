WITH versions AS (
    SELECT *, NULL::BIGINT AS amendment_id, false AS is_void FROM posted_transactions
    UNION BY NAME
    FROM amended_transactions
)
SELECT * EXCLUDE (landed_at, amendment_id, is_void), (row_number() OVER arrivals)::INTEGER AS version_no,
       amendment_id, is_void, landed_at AS valid_from, lead(landed_at) OVER arrivals AS valid_to
FROM versions AS own
WHERE NOT EXISTS (
    FROM versions AS rival
    WHERE rival.transaction_id = own.transaction_id AND rival.landed_at <= own.landed_at
          AND rival.amendment_id IS NOT NULL AND (own.amendment_id IS NULL OR rival.amendment_id > own.amendment_id)
)
WINDOW arrivals AS (PARTITION BY transaction_id ORDER BY landed_at)
