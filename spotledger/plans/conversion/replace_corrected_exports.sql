-- uses: converted_rows, delivery_outcomes
SELECT source_file, sheet_row, delivery_id, bill_code, line, air_date, market, lang, gross_rate, broker_fees
FROM converted_rows
WHERE delivery_id IN (SELECT delivery_id FROM delivery_outcomes WHERE in_force)
