-- uses: billed_spots, apply_language_overrides
SELECT revenue_month, lang, count(*) AS spots, count(*) FILTER (spot_type = 'BNS') AS bonus_spots,
       sum(length_s)::BIGINT AS aired_s, sum(gross_rate) AS gross, sum(broker_fees) AS commission
FROM billed_spots JOIN apply_language_overrides USING (source_file, row_no)
GROUP BY ALL
