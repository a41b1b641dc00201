-- uses: ledger_rows
WITH paid AS (
    SELECT *, min(revenue_month) OVER (PARTITION BY bill_code) AS cohort_month
    FROM ledger_rows
    WHERE bill_code IS NOT NULL AND bill_month IS NOT NULL AND gross_rate > 0
)
SELECT cohort_month, datediff('month', cohort_month, revenue_month)::INT AS months_since,
       count(DISTINCT bill_code) AS active, cohort_size, active / cohort_size AS retention, sum(gross_rate) AS gross
FROM paid JOIN (SELECT cohort_month, count(DISTINCT bill_code) AS cohort_size FROM paid GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
