-- The counts that approx_active_advertisers estimates.
-- uses: ledger_rows
SELECT market, (date_trunc('month', air_date) + to_months(age::INT))::DATE AS air_month, count(*) AS spots,
       count(DISTINCT bill_code) AS advertisers, count(DISTINCT media) AS media_codes
FROM (SELECT *, unnest(range(12)) AS age FROM ledger_rows WHERE air_date IS NOT NULL)
GROUP BY ALL
HAVING min(age) = 0
