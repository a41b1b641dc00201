-- uses: ledger_rows
WITH days AS (
    SELECT bill_code, market, air_date, count(*) AS spots, sum(gross_rate) AS gross,
           air_date - lag(air_date) OVER (PARTITION BY bill_code, market ORDER BY air_date) > 7 AS resumes
    FROM ledger_rows
    WHERE bill_code IS NOT NULL AND air_date IS NOT NULL
    GROUP BY bill_code, market, air_date
)
SELECT bill_code, market, min(air_date) AS first_air, max(air_date) AS last_air,
       (last_air - first_air + 1)::INT AS total_days, count(*) AS air_days, sum(spots)::BIGINT AS spots,
       sum(gross) AS gross,
       (first_air - lag(last_air) OVER (PARTITION BY bill_code, market ORDER BY flight) - 1)::INT AS days_off
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY bill_code, market ORDER BY air_date) AS flight FROM days)
GROUP BY bill_code, market, flight
