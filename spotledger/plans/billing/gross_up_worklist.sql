-- uses: billed_spots
SELECT source_file, exported_rate, row_number() OVER (PARTITION BY source_file ORDER BY exported_rate) AS rate_rank,
       count(*) AS spots, min(net_rate) AS net_rate, min(full_gross)::DECIMAL(24, 10) AS full_gross,
       sum(gross_rate - exported_rate) AS billing_change
FROM billed_spots
WHERE NOT is_preset AND agency_fee > 0 AND exported_rate > 0
GROUP BY source_file, exported_rate
