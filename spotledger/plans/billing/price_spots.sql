-- uses: billed_spots
SELECT source_file, row_no, exported_rate, gross_rate, spot_type, broker_fees FROM billed_spots
