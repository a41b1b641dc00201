-- uses: billed_spots, bill_codes
SELECT agency, revenue_month, count(DISTINCT source_file) AS order_count,
       count(DISTINCT nullif(client, '')) AS client_count, sum(gross_rate) AS gross, sum(broker_fees) AS commission,
       commission::DOUBLE / nullif(gross, 0)::DOUBLE AS effective_fee,
       sum(commission) OVER (PARTITION BY agency, year(revenue_month) ORDER BY revenue_month) AS commission_ytd
FROM billed_spots JOIN bill_codes USING (source_file)
WHERE agency_flag = 'Agency' AND bill_month IS NOT NULL
GROUP BY agency, revenue_month
