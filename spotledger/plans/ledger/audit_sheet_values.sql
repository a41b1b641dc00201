-- uses: ledger_rows
WITH blank AS (
    SELECT sheet_file, row_no FROM sheet_rows WHERE COLUMNS(* EXCLUDE (sheet_file, row_no)) IS NULL
), checks AS (
    SELECT sheet_file, row_no,
           unnest(['end_date', 'spot_type', 'bill_month', 'priority', 'broker_fees']) AS check_name,
           unnest([air_date::TEXT, if(gross_rate = 0, 'BNS', 'COM'),
                   if(billing_type = 'Calendar', air_date, date_trunc('month', date_trunc('week', air_date)::DATE + 6)::DATE)::TEXT,
                   '4', '0']) AS expected,
           unnest([end_date::TEXT, spot_type, bill_month::TEXT, priority::TEXT,
                   if(broker_fees = 0 OR agency_flag = 'Agency', '0', NULL)]) AS found
    FROM ledger_rows ANTI JOIN blank USING (sheet_file, row_no)
)
SELECT sheet_file, row_no, check_name, expected FROM checks WHERE found IS DISTINCT FROM expected
