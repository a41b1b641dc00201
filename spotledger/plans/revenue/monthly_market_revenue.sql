-- uses: billed_spots
SELECT revenue_month, market, count(*) AS spots, count(*) FILTER (spot_type = 'BNS') AS bonus_spots,
       count(DISTINCT source_file) AS order_count, sum(gross_rate) AS gross, sum(broker_fees) AS commission,
       sum(gross_rate - broker_fees) AS net
FROM billed_spots
GROUP BY ALL
