-- uses: landed_spots, resolve_order_terms
SELECT source_file, row_no, air_date, if(entry_id IS NULL, 'Calendar', t.billing_type) AS billing_type,
       dayname(air_date) AS day_name,
       date_trunc('month', date_trunc('week', air_date)::DATE + 6)::DATE AS broadcast_month,
       if(entry_id IS NULL OR t.billing_type = 'Calendar', air_date, broadcast_month) AS bill_month
FROM landed_spots LEFT JOIN resolve_order_terms t USING (source_file)
