-- uses: converted_rows
SELECT * EXCLUDE (delivery_id) FROM converted_rows WHERE delivery_id IS NULL
