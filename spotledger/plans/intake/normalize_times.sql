-- uses: landed_spots
SELECT source_file, row_no, time_in, time_out,
       block[1] / 86400 AS in_fraction, block[2] / 86400 AS out_fraction, length_s / 86400 AS length_fraction
FROM landed_spots
