-- uses: landed_spots
SELECT source_file, row_no, line, spot_no, exported_rate AS gross_rate, length_s, air_date, market, program, media,
       description
FROM landed_spots
