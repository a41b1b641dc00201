-- uses: billed_spots
SELECT source_file, row_no, dayname(air_date) AS day_name, if(length_s > 120, 'LONG', 'SPOT') AS spot_format,
       gross_rate AS spot_value, broker_fees, 4 AS priority, (gross_rate - broker_fees)::DECIMAL(32, 16) AS station_net
FROM billed_spots
