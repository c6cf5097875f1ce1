SELECT transaction_id, rule_name, enriched.account_number, txn_time, amount, is_known, home_city
FROM {{rule_hits}} JOIN {{account_enrichment}} AS enriched USING (transaction_id)
WHERE rule_name IN ('high_amount', 'international_decline', 'night_high')
