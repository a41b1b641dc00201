-- uses: ledger_rows
SELECT s.sheet_file, count(DISTINCT l.sheet_file) AS sheets_combined, count(l.sheet_file) AS rows_added,
       count(*) - count(l.sheet_file) AS rows_skipped
FROM sheet_rows s LEFT JOIN ledger_rows l ON l.sheet_file = s.sheet_file AND l.row_no = s.row_no
GROUP BY ROLLUP (s.sheet_file)
