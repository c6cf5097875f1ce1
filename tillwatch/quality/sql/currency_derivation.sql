WITH derived AS (
    SELECT *, (SELECT min(upper(trim(listed.currency, ' '))) FROM country_currencies AS listed
               WHERE upper(trim(listed.country, ' ')) = upper(trim(posted.country, ' '))) AS listed_currency
    FROM posted_transactions AS posted
)
SELECT transaction_id, country, currency AS stated_currency, coalesce(listed_currency, 'EUR') AS derived_currency,
       listed_currency IS NOT NULL AS is_listed
FROM derived
WHERE upper(trim(currency, ' ')) IS DISTINCT FROM derived_currency
