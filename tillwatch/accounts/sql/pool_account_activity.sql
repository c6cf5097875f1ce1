WITH seen AS (
    SELECT DISTINCT account_number, date_trunc('month', txn_time) AS month
    FROM posted_transactions WHERE txn_time IS NOT NULL
), histories AS (
    SELECT list(month) AS months FROM seen SEMI JOIN account_pool USING (account_number) GROUP BY account_number
), counted AS (
    SELECT month, (SELECT count(*) FROM histories WHERE month IN months) AS active_accounts,
           (SELECT count(*) FROM histories WHERE month = list_min(months)) AS new_accounts,
           (SELECT count(*) FROM histories
            WHERE month - INTERVAL 1 MONTH IN months AND month NOT IN months) AS lapsed_accounts
    FROM (SELECT DISTINCT month FROM seen)
)
SELECT strftime(month, '%Y_%m') AS year_month, active_accounts,
       (SELECT count(*) FROM account_pool) - active_accounts AS idle_accounts, new_accounts, lapsed_accounts
FROM counted
