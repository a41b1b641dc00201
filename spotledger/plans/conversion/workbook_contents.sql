-- What each order's workbook holds, for the template that apply_template_formulas.sql describes.
-- uses: build_run_sheet
SELECT source_file, 'processed_' || regexp_replace(source_file, '\.csv$', '') || '.xlsx' AS file_name, count(*) AS spots,
       5 * spots + count(*) FILTER (agency_flag = 'Agency') AS formula_cells,
       replace('D@=TEXT(B@,"dddd");K@=IF(G@*86400>120.5,"LONG","SPOT");R@=P@;V@=R@-T@',
               '@', ((spots - 1) % 1048575 + 2)::TEXT) AS last_formulas
FROM build_run_sheet
GROUP BY source_file
