-- The run sheets of the landed orders, and of every delivery that converts.
-- uses: priced_rows, tagged_rows, bill_codes
SELECT p.delivery_id, p.source_file, p.row_no,
       row_number() OVER (PARTITION BY p.delivery_id, p.source_file ORDER BY p.row_no) AS sheet_row,
       CASE WHEN p.delivery_id IS NULL THEN b.bill_code
            WHEN agency_flag = 'Agency' THEN concat_ws(':', nullif(o.agency, ''), nullif(o.client, ''))
            ELSE o.client END AS bill_code,
       air_date, air_date AS end_date, dayname(air_date) AS day_name, time_in, time_out, length_s, media, program,
       lang, NULL::VARCHAR AS spot_format, spot_no, line, spot_type, estimate, gross_rate,
       if(is_preset, market, NULL) AS make_good, gross_rate AS spot_value, bill_month, broker_fees, 4 AS priority,
       (gross_rate - broker_fees)::DECIMAL(32, 16) AS station_net,
       sales_person, revenue_type, billing_type, agency_flag, affidavit, contract, market
FROM priced_rows p
JOIN tagged_rows t
    ON t.source_file = p.source_file AND t.row_no = p.row_no AND t.delivery_id IS NOT DISTINCT FROM p.delivery_id
LEFT JOIN bill_codes b ON b.source_file = p.source_file
LEFT JOIN delivery_outlines o ON o.delivery_id = p.delivery_id
WHERE p.age = 1 AND coalesce(len(o.missing), 0) = 0
