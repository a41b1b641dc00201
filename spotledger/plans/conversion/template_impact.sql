-- That template gives the amounts of the house formulas, so only Day and Format can differ.
-- uses: build_run_sheet, apply_template_formulas
WITH cells AS (
    SELECT source_file, sheet_row, unnest(['day_name', 'spot_format']) AS column_name,
           unnest([was.day_name, was.spot_format]) AS old_value, unnest([now.day_name, now.spot_format]) AS new_value
    FROM build_run_sheet AS was JOIN apply_template_formulas AS now USING (source_file, sheet_row)
)
SELECT source_file, column_name, count(*) AS spots_changed, count(*) FILTER (new_value IS NULL) AS spots_emptied,
       min(sheet_row) AS first_sheet_row, NULL::DECIMAL(38, 16) AS amount_change
FROM cells
WHERE old_value IS DISTINCT FROM new_value
GROUP BY source_file, column_name
