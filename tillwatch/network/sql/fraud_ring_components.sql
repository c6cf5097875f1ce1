WITH RECURSIVE sightings AS (
    SELECT DISTINCT account_number, lower(trim(merchant_name, ' ')) AS merchant, upper(country) AS country,
           date_trunc('hour', txn_time) AS hour
    FROM posted_transactions
    WHERE upper(country) <> 'UK' AND upper(status) = 'DECLINED' AND merchant NOT IN ('', 'n/a')
), links AS MATERIALIZED (
    SELECT DISTINCT one.account_number AS source, other.account_number AS target
    FROM sightings AS one JOIN sightings AS other USING (merchant, country, hour)
    WHERE source <> target
), reach AS (
    SELECT source AS account_number, source AS member FROM links
    UNION
    SELECT account_number, target FROM reach JOIN links ON member = source
)
SELECT account_number, min(member) AS ring_id, count(DISTINCT member) AS ring_size FROM reach GROUP BY account_number
