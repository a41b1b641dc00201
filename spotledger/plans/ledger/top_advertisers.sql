-- uses: ledger_rows
WITH spend AS (
    SELECT year(bill_month)::INT AS revenue_year, market, lang, bill_code, sum(gross_rate) AS gross
    FROM ledger_rows
    WHERE bill_code IS NOT NULL AND bill_month IS NOT NULL
    GROUP BY ALL
)
SELECT revenue_year, market, lang, (row_number() OVER (field ORDER BY gross DESC, bill_code))::INT AS place,
       bill_code, gross, gross::DOUBLE / nullif(sum(gross) OVER field, 0)::DOUBLE AS share
FROM spend
WINDOW field AS (PARTITION BY revenue_year, market, lang)
QUALIFY place <= 10
