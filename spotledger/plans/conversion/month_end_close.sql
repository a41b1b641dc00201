-- uses: convert_exports, build_run_sheet
SELECT date_trunc('month', bill_month)::DATE AS revenue_month, revenue_type, billing_type,
       count(DISTINCT source_file) AS sheets, count(*) AS spots, sum(gross_rate) AS gross,
       sum(broker_fees) AS commission, sum(gross_rate - broker_fees) AS net
FROM (FROM convert_exports
      UNION ALL
      FROM build_run_sheet WHERE source_file NOT IN (SELECT source_file FROM convert_exports))
GROUP BY ALL
