-- uses: judged_rows
SELECT source_file, row_no, drop_reason, id_contrattirighe, importo2, dateschedule, timerange2
FROM judged_rows
WHERE delivery_id IS NULL AND drop_reason IS NOT NULL
