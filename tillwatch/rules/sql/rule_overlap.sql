WITH hits AS {{rule_hits}}, names AS {{rule_names}}, counted AS (
    SELECT a.rule_name AS rule_a, b.rule_name AS rule_b,
           (SELECT count(*) FROM hits WHERE rule_name = a.rule_name) AS hits_a,
           (SELECT count(*) FROM hits WHERE rule_name = b.rule_name) AS hits_b,
           (SELECT count(DISTINCT transaction_id) FROM hits WHERE rule_name IN (a.rule_name, b.rule_name)) AS either
    FROM names AS a JOIN names AS b ON a.rule_name < b.rule_name
)
SELECT * EXCLUDE (either), hits_a + hits_b - either AS hits_both, hits_both / nullif(either, 0) AS overlap_share
FROM counted
