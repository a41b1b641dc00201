-- uses: header_parties, resolve_order_terms
SELECT source_file, coalesce(h.agency, '') AS agency, coalesce(h.client, '') AS client,
       concat_ws(':', if(entry_id IS NULL OR agency_flag = 'Agency', nullif(h.agency, ''), NULL), nullif(h.client, ''))
           AS bill_code
FROM (SELECT DISTINCT source_file FROM raw_spots)
LEFT JOIN header_parties h USING (source_file)
LEFT JOIN resolve_order_terms USING (source_file)
