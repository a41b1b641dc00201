-- uses: billed_spots
SELECT ['market', 'contract', 'month'][1 + grouping(contract) + grouping(market)] AS tier,
       bill_month, contract, market AS make_good,
       count(*) FILTER (spot_type = 'COM') AS paid_spots, count(*) FILTER (spot_type = 'BNS') AS bonus_spots,
       sum(gross_rate) AS gross, sum(broker_fees) AS commission, sum(gross_rate - broker_fees) AS net
FROM billed_spots
WHERE is_preset
GROUP BY bill_month, ROLLUP (contract, market)
