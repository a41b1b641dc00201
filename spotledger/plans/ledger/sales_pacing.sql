-- uses: ledger_rows
WITH months AS (
    SELECT sales_person, revenue_month, sum(gross_rate) AS gross
    FROM ledger_rows
    WHERE sales_person IS NOT NULL AND bill_month IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       sum(m.gross) OVER (PARTITION BY m.sales_person, year(m.revenue_month) ORDER BY m.revenue_month) AS gross_ytd,
       coalesce(p.gross, 0) AS prior_year_gross, m.gross::DOUBLE / nullif(p.gross, 0)::DOUBLE AS pace,
       rank() OVER (PARTITION BY m.revenue_month ORDER BY m.gross DESC) AS month_rank
FROM months m
LEFT JOIN months p ON p.sales_person = m.sales_person AND p.revenue_month = m.revenue_month - INTERVAL 1 YEAR
