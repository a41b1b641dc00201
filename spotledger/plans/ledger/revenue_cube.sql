-- uses: ledger_rows
SELECT grouping(revenue_month, market, lang, revenue_type)::INT AS rolled_up, revenue_month, market, lang, revenue_type,
       count(*) AS spots, count(*) FILTER (gross_rate <> 0) AS paid_spots, sum(gross_rate) AS gross,
       sum(broker_fees) AS commission, count(DISTINCT bill_code) AS advertisers
FROM ledger_rows
GROUP BY CUBE (revenue_month, market, lang, revenue_type)
HAVING spots > 0
