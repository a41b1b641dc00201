-- uses: ledger_rows
SELECT contract, line, spot_no, air_date, market, count(DISTINCT sheet_file) AS sheets, count(*) AS copies,
       first_sheet, sum(if(sheet_file = first_sheet, 0, gross_rate)) AS excess_gross
FROM (SELECT *, min(sheet_file) OVER (PARTITION BY contract, line, spot_no, air_date, market) AS first_sheet
      FROM ledger_rows
      WHERE contract IS NOT NULL AND line IS NOT NULL AND spot_no IS NOT NULL AND air_date IS NOT NULL)
GROUP BY ALL
HAVING sheets > 1
