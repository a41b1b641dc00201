-- uses: billed_spots, bill_codes
WITH lines AS (
    SELECT source_file, revenue_month AS invoice_month, line, market, length_s, gross_rate, bill_code, contract,
           count(*) AS spots, min(air_date) AS first_air, max(air_date) AS last_air,
           round(sum(gross_rate), 2) AS amount, round(sum(broker_fees), 2) AS commission
    FROM billed_spots JOIN bill_codes USING (source_file)
    GROUP BY ALL
)
SELECT *, amount - commission AS amount_due,
       sum(amount - commission) OVER (PARTITION BY source_file, invoice_month) AS invoice_due
FROM lines
