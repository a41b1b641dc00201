-- uses: build_run_sheet
WITH shown AS (
    SELECT *,
           [printf(if(cents < 0, '($%,d.%02d)', '$%,d.%02d'), abs(cents) // 100, abs(cents) % 100)
               FOR cents IN [(round(gross_rate, 2) * 100)::BIGINT, (round(broker_fees, 2) * 100)::BIGINT]] AS money,
           abs(length_s) AS s
    FROM build_run_sheet
)
SELECT source_file, sheet_row, bill_code, coalesce(strftime(air_date, '%-m/%-d/%y'), '') AS air_date,
       regexp_replace(time_in, '^0', '') AS time_in, regexp_replace(time_out, '^0', '') AS time_out,
       printf('%s%d:%02d:%02d', if(length_s < 0, '-', ''), s // 3600, s // 60 % 60, s % 60) AS spot_length,
       estimate, money[1] AS gross_rate, coalesce(strftime(bill_month, '%b-%y'), '') AS bill_month,
       money[2] AS broker_fees, coalesce(market, '') AS market
FROM shown
