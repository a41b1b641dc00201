-- The rows of the sheets that are combined, with amounts and seconds.
-- uses: standardize_money, decode_sheet_times
SELECT s.* EXCLUDE (gross_rate, spot_value, broker_fees, station_net),
       m.gross_rate, m.broker_fees, in_s, length_s, block_s,
       date_trunc('month', bill_month)::DATE AS revenue_month
FROM sheet_rows s
JOIN standardize_money m USING (sheet_file, row_no)
JOIN decode_sheet_times USING (sheet_file, row_no)
WHERE right(sheet_file, 5) IN ('.xlsx', '.xlsm') AND sheet_file <> 'combined_output.xlsx'
