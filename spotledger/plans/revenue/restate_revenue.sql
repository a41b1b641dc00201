-- uses: priced_rows
SELECT revenue_month, sales_person,
       count(*) FILTER (turn = 1) AS spots_before, count(*) FILTER (age = 1) AS spots_after,
       sum(if(turn = 1, gross_rate, 0)) AS gross_before, sum(if(age = 1, gross_rate, 0)) AS gross_after,
       sum(if(turn = 1, broker_fees, 0)) AS fees_before, sum(if(age = 1, broker_fees, 0)) AS fees_after
FROM priced_rows
WHERE delivery_id IS NULL
GROUP BY ALL
HAVING spots_before <> spots_after OR gross_before <> gross_after OR fees_before <> fees_after
