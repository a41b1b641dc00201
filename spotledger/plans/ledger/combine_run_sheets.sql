SELECT sheet_file, row_no, row_number() OVER (ORDER BY sheet_file, row_no) AS combined_row,
       * EXCLUDE (sheet_file, row_no)
FROM sheet_rows
WHERE right(sheet_file, 5) IN ('.xlsx', '.xlsm') AND sheet_file <> 'combined_output.xlsx'
